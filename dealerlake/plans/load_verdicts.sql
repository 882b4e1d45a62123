WITH RECURSIVE loads AS MATERIALIZED (
    SELECT
        _load_id, loads._periodo, loads._from_first,
        count(_record_hash) AS curated_rows,
        count(*) FILTER (dq_key_ok) AS key_ok,
        coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS amount
    FROM {{sources/ordered_loads}} AS loads LEFT JOIN {{layers/curated_by_load}} USING (_load_id)
    GROUP BY ALL
), judged (_periodo, _from_first, verdict, live_load_id, live_facts) AS (
    SELECT DISTINCT _periodo, 0::BIGINT, '', NULL::BIGINT, 0::BIGINT FROM loads
    UNION ALL
    SELECT
        loads._periodo,
        loads._from_first,
        CASE
            WHEN curated_rows = 0 THEN 'empty'
            WHEN 100 * key_ok < 90 * curated_rows THEN 'low_quality'
            WHEN 100 * curated_rows < 90 * live_facts THEN 'shrunk'
            ELSE 'published'
        END AS ruling,
        if(ruling = 'published', _load_id, live_load_id),
        if(ruling = 'published', curated_rows, live_facts)
    FROM judged JOIN loads ON loads._periodo = judged._periodo AND loads._from_first = judged._from_first + 1
)
SELECT
    _load_id AS load_id, _periodo, curated_rows, key_ok, verdict, live_load_id, live_facts,
    coalesce((SELECT amount FROM loads WHERE _load_id = live_load_id), 0)::DECIMAL(28, 2) AS live_amount
FROM loads JOIN judged USING (_periodo, _from_first)
