-- The loads, numbered within their period from the first and from the last to arrive.
SELECT
    load_id AS _load_id,
    received_at AS _ingestion_ts,
    source_file AS _source_file,
    periodo AS _periodo,
    row_number() OVER arrivals AS _from_first,
    count(*) OVER (PARTITION BY periodo) + 1 - _from_first AS _from_last,
    lag(load_id) OVER arrivals AS _previous_load_id
FROM report_loads
WINDOW arrivals AS (PARTITION BY periodo ORDER BY received_at, load_id)
