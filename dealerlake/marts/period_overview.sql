WITH phones AS (
    SELECT
        _periodo, telefono_cliente,
        count(*) AS requests, min(fecha_evento) AS first_day, max(fecha_evento) AS last_day
    FROM {{layers/curated_rows}}
    GROUP BY ALL
)
SELECT
    _periodo, sum(requests)::BIGINT AS filas, count(telefono_cliente) AS clientes_unicos,
    min(first_day) AS fecha_min, max(last_day) AS fecha_max
FROM phones
GROUP BY ALL
ORDER BY ALL
