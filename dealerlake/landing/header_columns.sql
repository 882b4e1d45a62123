SELECT
    *,
    replace(regexp_replace(raw_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ' ', '_')
        AS clean_name,
    count(*) OVER (PARTITION BY file_id, lower(clean_name)) > 1 AS collides
FROM (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS raw_name
    FROM {{landing/file_lines}}
    WHERE is_header
)
