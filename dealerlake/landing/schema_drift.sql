WITH headers AS {{landing/header_columns}},
pairs AS (
    SELECT
        source_name, _periodo, file_id,
        lag(_periodo) OVER periods AS previous_periodo,
        lag(file_id) OVER periods AS previous_file_id
    FROM {{landing/file_catalog}}
    JOIN {{landing/file_verdicts}} USING (file_id)
    WHERE file_status = 'current' AND verdict = 'ok'
    WINDOW periods AS (PARTITION BY source_name ORDER BY _periodo)
    QUALIFY previous_file_id IS NOT NULL
), positions AS (
    SELECT pairs.*, clean_name, column_no AS new_no FROM pairs JOIN headers USING (file_id)
    UNION ALL BY NAME
    SELECT pairs.*, clean_name, column_no AS old_no
    FROM pairs JOIN headers ON headers.file_id = previous_file_id
)
SELECT
    source_name, _periodo, previous_periodo, clean_name AS column_name,
    CASE WHEN max(old_no) IS NULL THEN 'added' WHEN max(new_no) IS NULL THEN 'dropped'
        ELSE 'moved' END AS drift,
    max(old_no) AS old_column_no,
    max(new_no) AS new_column_no
FROM positions
GROUP BY source_name, _periodo, previous_periodo, clean_name
HAVING old_column_no IS DISTINCT FROM new_column_no
