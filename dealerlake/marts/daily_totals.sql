-- Stated on Silver, so that it also checks the star that Spark goes through.
SELECT
    fecha_evento AS fecha,
    count(*) AS bajas,
    coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS monto_total
FROM {{marts/period_rows}}
GROUP BY fecha_evento
ORDER BY fecha_evento NULLS FIRST
