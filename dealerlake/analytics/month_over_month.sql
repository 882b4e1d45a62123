SELECT *, (monto_total - previous_amount)::DOUBLE / nullif(abs(previous_amount), 0) AS growth
FROM (
    SELECT
        pairs._periodo,
        previous_periodo,
        ruc_entidad,
        count(*) FILTER (request._periodo = pairs._periodo) AS events,
        count(*) FILTER (request._periodo = previous_periodo) AS previous_events,
        coalesce(sum(monto_total) FILTER (request._periodo = pairs._periodo), 0)::DECIMAL(28, 2)
            AS monto_total,
        coalesce(sum(monto_total) FILTER (request._periodo = previous_periodo), 0)::DECIMAL(28, 2)
            AS previous_amount
    FROM {{layers/period_pairs}} AS pairs
    JOIN {{layers/curated_rows}} AS request
        ON request._periodo BETWEEN previous_periodo AND pairs._periodo
    WHERE ruc_entidad <> ''
    GROUP BY ALL
)
