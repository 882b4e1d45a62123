SELECT *, silver_rows - gold_rows AS diff
FROM (
    SELECT
        '2025-03' AS periodo,
        (SELECT count(*) FROM {{marts/period_rows}}) AS silver_rows,
        (SELECT count(*) FROM {{layers/facts}} WHERE _periodo = '2025-03') AS gold_rows
)
