SELECT
    _periodo,
    count(*) AS row_count,
    count(DISTINCT _record_hash) AS distinct_records,
    count(DISTINCT _ingestion_ts) AS ingestions,
    min(_record_hash) AS min_hash,
    max(_record_hash) AS max_hash
FROM {{layers/history_rows}}
GROUP BY ALL
