WITH delivered AS (
    SELECT
        file_id,
        line_no,
        max(cell) FILTER (upper(clean_name) = 'TELF_CLIENTE') AS telf_cliente,
        max(cell) FILTER (upper(clean_name) = 'FECHA') AS fecha,
        max(cell) FILTER (upper(clean_name) = 'HORA') AS hora,
        sha256(
            string_agg(coalesce(cell, ''), '||' ORDER BY column_no)
                FILTER (NOT starts_with(clean_name, '_'))
        ) AS _record_hash
    FROM {{landing/line_cells}}
    GROUP BY file_id, line_no
)
SELECT
    timed.* EXCLUDE (_record_hash),
    _record_hash,
    file_path AS _source_file,
    received_at AS _ingestion_ts
FROM {{layers/event_times}} AS timed
JOIN landing_files USING (file_id)
