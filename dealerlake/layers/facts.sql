WITH requests AS {{layers/curated_rows}}
SELECT COLUMNS('^[^_]'), _record_hash, _source_file, _ingestion_ts, _periodo
FROM {{layers/keyed_facts}}
