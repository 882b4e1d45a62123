SELECT
    _periodo,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (regexp_full_match(cell, ' +')) AS blank_count,
    count(*) FILTER (regexp_matches(cell, '[^ ]') AND (cell LIKE ' %' OR cell LIKE '% '))
        AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INT AS max_length
FROM {{quality/delivered_cells}}
GROUP BY ALL
