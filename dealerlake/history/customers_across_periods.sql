SELECT
    telefono_cliente AS telefono,
    sha256(telefono_cliente) AS sk_cliente,
    min(_periodo) AS first_periodo,
    max(_periodo) AS last_periodo,
    count(*) AS events,
    last(cliente ORDER BY _periodo, fecha_evento NULLS FIRST) FILTER (cliente <> '') AS cliente,
    last(nombre_cliente ORDER BY _periodo, fecha_evento NULLS FIRST) FILTER (nombre_cliente <> '')
        AS nombre_cliente
FROM {{layers/curated_rows}}
WHERE telefono_cliente <> ''
GROUP BY telefono_cliente
