SELECT *, monto_total::DOUBLE / nullif(bajas, 0) AS ticket_promedio
FROM (
    SELECT
        _periodo,
        _load_id AS load_id,
        count(fact_id) AS bajas,
        count(DISTINCT nullif(telefono, '')) AS customers,
        coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS monto_total
    FROM {{sources/ordered_loads}}
    LEFT JOIN {{layers/facts}} USING (_periodo)
    WHERE _from_last = 1
    GROUP BY ALL
)
