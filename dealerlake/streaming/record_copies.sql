SELECT _load_id AS load_id, _record_hash, _periodo, _fecha_evt, _hora_evt, count(*) AS copies
FROM {{layers/loaded_rows}}
GROUP BY ALL
