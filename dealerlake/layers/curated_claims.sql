WITH bronze_rows AS {{layers/claims_history}}
SELECT
    _periodo, telefono_cliente, fecha_evento, ts_evento, ruc_entidad, entidad, cliente, total,
    COLUMNS('^dq_'), _record_hash, _ingestion_ts
FROM {{layers/latest_requests}}
