WITH kept AS {{layers/curated_by_load}}
SELECT
    _load_id AS load_id,
    _periodo,
    lines AS history_rows,
    CASE WHEN _from_last = 1 THEN lines ELSE 0 END AS snapshot_rows,
    (SELECT count(*) FROM kept WHERE kept._load_id = loads._load_id AND kept._from_last = 1)
        AS fact_rows
FROM (
    SELECT *, (SELECT count(*) FROM report_rows WHERE load_id = _load_id) AS lines
    FROM {{sources/ordered_loads}}
) AS loads
