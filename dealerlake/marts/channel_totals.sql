-- Stated on Silver, so that it also checks the star that Spark goes through.
SELECT
    nullif(canal, '') AS canal,
    count(*) AS bajas,
    coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS monto_total
FROM {{marts/period_rows}}
GROUP BY ALL
ORDER BY bajas DESC, 1 NULLS FIRST
