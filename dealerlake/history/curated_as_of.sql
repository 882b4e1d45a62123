SELECT
    _periodo, telefono_cliente, fecha_evento, ts_evento, monto_total, ruc_entidad, estado,
    _record_hash, _load_id AS load_id
FROM {{layers/curated_by_load}}
WHERE _load_id IN (
    SELECT arg_max(_load_id, _from_first)
    FROM {{sources/ordered_loads}}
    WHERE _ingestion_ts <= TIMESTAMPTZ '2025-04-10 00:00:00+00'
    GROUP BY _periodo
)
