SELECT
    grouping(_periodo, canal, estado)::INT AS rolled_up,
    _periodo, canal, estado,
    count(*) AS events,
    count(DISTINCT nullif(telefono_cliente, '')) AS customers,
    coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS monto_total,
    coalesce(sum(monto_total), 0)::DOUBLE / count(*) AS ticket_promedio
FROM (
    SELECT * REPLACE (nullif(upper(canal), '') AS canal, nullif(upper(estado), '') AS estado)
    FROM {{layers/curated_rows}}
)
GROUP BY CUBE (_periodo, canal, estado)
HAVING events > 0
