SELECT
    _periodo, telefono_cliente, fecha_evento, ts_evento, ruc_entidad, total, dq_score,
    _record_hash, _ingestion_ts
FROM {{layers/curated_claims}}
