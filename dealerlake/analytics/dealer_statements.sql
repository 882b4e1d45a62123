WITH totals AS (
    SELECT
        _periodo,
        nullif(ruc_entidad, '') AS ruc_entidad,
        count(*) AS events,
        count(*) - count(monto_total) AS events_without_amount,
        coalesce(sum(COLUMNS('^(monto_|total$)')), 0)::DECIMAL(28, 2)
    FROM {{layers/curated_rows}}
    GROUP BY ALL
)
SELECT totals._periodo, ruc_entidad, entidad, totals.* EXCLUDE (_periodo, ruc_entidad)
FROM totals
LEFT JOIN {{history/commonest_names}} AS names
    ON names._periodo = totals._periodo AND dealer IS NOT DISTINCT FROM ruc_entidad
