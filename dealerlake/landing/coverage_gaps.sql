WITH delivered AS (
    SELECT source_name, _periodo, (_periodo || '-01')::DATE AS first_day, verdict, data_lines
    FROM {{landing/file_catalog}}
    JOIN {{landing/file_verdicts}} USING (file_id)
    WHERE file_status = 'current'
), expected AS (
    SELECT
        source_name,
        strftime(unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)), '%Y-%m')
            AS _periodo
    FROM delivered
    GROUP BY source_name
)
SELECT
    source_name,
    _periodo,
    CASE WHEN verdict IS NULL THEN 'missing' WHEN verdict <> 'ok' THEN verdict
        WHEN data_lines = 0 THEN 'no_lines' END AS gap
FROM expected
LEFT JOIN delivered USING (source_name, _periodo)
WHERE gap IS NOT NULL
