SELECT *, monto_total::DOUBLE / bajas AS ticket_promedio
FROM (
    SELECT _periodo, count(*) AS bajas, coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS monto_total
    FROM {{marts/period_rows}}
    GROUP BY ALL
)
