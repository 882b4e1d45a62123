WITH bronze_rows AS {{layers/history_rows}}
SELECT
    _periodo, telefono_cliente, fecha_evento, ts_evento, monto_total, ruc_entidad, canal, estado,
    dq_score, _record_hash, _ingestion_ts
FROM {{layers/latest_requests}}
