SELECT
    loads._periodo,
    max(loads._from_first) - 1 AS resends,
    count(*) FILTER (kept._from_first = 1) AS facts_before,
    count(*) FILTER (kept._from_last = 1) AS facts_after,
    coalesce(sum(monto_total) FILTER (kept._from_first = 1), 0)::DECIMAL(28, 2) AS amount_before,
    coalesce(sum(monto_total) FILTER (kept._from_last = 1), 0)::DECIMAL(28, 2) AS amount_after
FROM {{sources/ordered_loads}} AS loads
LEFT JOIN {{layers/curated_by_load}} AS kept USING (_load_id)
GROUP BY loads._periodo
