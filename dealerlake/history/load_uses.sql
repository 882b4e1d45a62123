WITH history AS MATERIALIZED {{layers/loaded_rows}},
curated AS MATERIALIZED (SELECT * FROM {{layers/curated_by_load}} WHERE _from_last = 1),
past AS MATERIALIZED {{history/curated_as_of}},
first_loads AS (
    SELECT arg_min(history._load_id, history._from_first) AS _load_id
    FROM curated JOIN history USING (_periodo, _record_hash)
    GROUP BY _periodo, _record_hash
)
SELECT
    load_id,
    periodo AS _periodo,
    if(received_at < TIMESTAMPTZ '2025-04-03 00:00:00+00', 'batch', 'stream') AS ingested_by,
    (SELECT count(*) FROM history WHERE _load_id = load_id) AS history_rows,
    (SELECT count(*) FROM curated WHERE _load_id = load_id) AS curated_rows,
    (SELECT coalesce(sum(monto_total), 0) FROM curated WHERE _load_id = load_id)::DECIMAL(28, 2)
        AS monto_total,
    (SELECT count(*) FROM past WHERE past.load_id = report_loads.load_id) AS as_of_rows,
    (SELECT count(*) FROM first_loads WHERE _load_id = load_id) AS first_seen_facts
FROM report_loads
