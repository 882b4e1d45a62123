-- Each period that has curated rows, but the first, with the one before it.
SELECT _periodo, lag(_periodo) OVER (ORDER BY _periodo) AS previous_periodo
FROM (SELECT DISTINCT _periodo FROM {{layers/curated_rows}})
QUALIFY previous_periodo IS NOT NULL
