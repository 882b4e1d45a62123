SELECT
    telefono_cliente,
    fecha_evento,
    count(*) AS periods,
    min(_periodo) AS first_periodo,
    max(_periodo) AS last_periodo,
    coalesce(sum(monto_total) FILTER (report_no > 1), 0)::DECIMAL(28, 2) AS repeated_amount,
    count(DISTINCT _record_hash) = 1 AS same_record
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY telefono_cliente, fecha_evento ORDER BY _periodo)
            AS report_no
    FROM {{layers/curated_rows}}
    WHERE dq_key_ok AND telefono_cliente <> '999999999'
)
GROUP BY ALL
HAVING periods > 1
