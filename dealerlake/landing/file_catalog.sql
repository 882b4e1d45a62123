WITH named AS (
    SELECT
        *,
        string_split(file_path, '/') AS parts,
        regexp_full_match(file_path, 'raw/[^/]+/[0-9]{4}/(0[1-9]|1[0-2])/[^/]+')
            AND parts[5] = parts[2] || '.tsv' AS fits,
        CASE WHEN fits THEN parts[2] END AS source_name,
        CASE WHEN fits THEN parts[3] || '-' || parts[4] END AS _periodo
    FROM landing_files
)
SELECT
    file_id,
    source_name,
    _periodo,
    CASE
        WHEN NOT fits THEN 'stray'
        WHEN row_number() OVER newest_first = 1 THEN 'current'
        ELSE 'superseded'
    END AS file_status,
    octet_length(file_bytes) AS size_bytes,
    sha256(file_bytes) AS checksum,
    min(file_id) OVER (PARTITION BY file_bytes) AS first_copy_id
FROM named
WINDOW newest_first AS (PARTITION BY source_name, _periodo ORDER BY received_at DESC, file_id DESC)
