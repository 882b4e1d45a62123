WITH headers AS (
    SELECT file_id, list(upper(clean_name)) AS names, bool_or(collides) AS collides
    FROM {{landing/header_columns}}
    GROUP BY ALL
), sizes AS (
    SELECT file_id, count(*) - 1 AS lines FROM {{landing/file_lines}} GROUP BY ALL
)
SELECT
    file_id,
    CASE WHEN try(decode(file_bytes)) IS NULL THEN 'latin-1' ELSE 'utf-8' END AS charset,
    coalesce(len(names), 0)::INT AS column_count,
    coalesce(lines, 0) AS data_lines,
    concat_ws(
        ',',
        CASE WHEN list_contains(names, 'TELF_CLIENTE') IS NOT true THEN 'TELF_CLIENTE' END,
        CASE WHEN list_contains(names, 'FECHA') IS NOT true THEN 'FECHA' END,
        CASE WHEN list_contains(names, 'HORA') IS NOT true THEN 'HORA' END
    ) AS missing_columns,
    CASE
        WHEN names IS NULL THEN 'empty'
        WHEN collides THEN 'collision'
        WHEN missing_columns <> '' THEN 'missing_columns'
        ELSE 'ok'
    END AS verdict
FROM landing_files
LEFT JOIN headers USING (file_id)
LEFT JOIN sizes USING (file_id)
