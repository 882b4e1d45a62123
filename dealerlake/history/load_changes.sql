WITH records AS (SELECT _load_id AS id, _record_hash FROM {{layers/loaded_rows}}),
loads AS {{sources/ordered_loads}},
records_before AS (
    SELECT _load_id AS id, _record_hash FROM loads JOIN records ON id = _previous_load_id
),
added AS (FROM records EXCEPT ALL FROM records_before),
removed AS (FROM records_before EXCEPT ALL FROM records)
SELECT *, previous_load_id IS NOT NULL AND added_rows + removed_rows = 0 AS is_repeat
FROM (
    SELECT
        _load_id AS load_id,
        _periodo,
        _previous_load_id AS previous_load_id,
        (SELECT count(*) FROM records WHERE id = _load_id) AS row_count,
        (SELECT count(DISTINCT _record_hash) FROM records WHERE id = _load_id) AS distinct_records,
        (SELECT count(*) FROM added WHERE id = _load_id) AS added_rows,
        (SELECT count(*) FROM removed WHERE id = _load_id) AS removed_rows
    FROM loads
)
