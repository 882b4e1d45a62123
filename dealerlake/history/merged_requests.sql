SELECT
    _periodo, telefono_cliente, fecha_evento, ts_evento, monto_total, estado, _record_hash,
    arg_min(_load_id, _from_first) OVER request AS first_load_id,
    _load_id AS last_load_id,
    _from_last > 1 AS is_deleted
FROM {{layers/curated_by_load}}
WINDOW request AS (PARTITION BY _periodo, telefono_cliente, fecha_evento)
QUALIFY _from_first = max(_from_first) OVER request
