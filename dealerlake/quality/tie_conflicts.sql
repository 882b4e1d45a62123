SELECT
    _periodo, telefono_cliente, fecha_evento, ts_evento,
    count(DISTINCT _record_hash) AS candidates,
    max(_record_hash) AS kept_hash,
    min(monto_total) AS min_amount,
    max(monto_total) AS max_amount
FROM (
    SELECT * FROM {{layers/cleaned_snapshot}}
    WHERE dq_key_ok
    QUALIFY rank() OVER (
        PARTITION BY _periodo, telefono_cliente, fecha_evento ORDER BY ts_evento DESC NULLS LAST
    ) = 1
)
GROUP BY ALL
HAVING candidates > 1
