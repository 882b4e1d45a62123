SELECT
    _periodo,
    _record_hash,
    fact_id,
    fact.monto_total,
    any_value(raw.telf_cliente) AS raw_phone,
    any_value(raw.fecha) AS raw_fecha,
    any_value(raw.monto_total) AS raw_monto_total,
    count(*) AS copies,
    count(DISTINCT _load_id) AS loads,
    arg_min(raw._source_file, _from_first) AS first_source_file,
    arg_min(raw._ingestion_ts, _from_first) AS first_seen_at
FROM {{layers/facts}} AS fact
JOIN {{layers/loaded_rows}} AS raw USING (_periodo, _record_hash)
GROUP BY ALL
