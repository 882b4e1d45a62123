SELECT *, (amount_last - amount_first)::DECIMAL(28, 2) AS adjustment
FROM (
    SELECT
        _periodo,
        nullif(ruc_entidad, '') AS ruc_entidad,
        count(*) FILTER (_from_first = 1) AS events_first,
        count(*) FILTER (_from_last = 1) AS events_last,
        coalesce(sum(monto_total) FILTER (_from_first = 1), 0)::DECIMAL(28, 2) AS amount_first,
        coalesce(sum(monto_total) FILTER (_from_last = 1), 0)::DECIMAL(28, 2) AS amount_last
    FROM {{layers/curated_by_load}}
    GROUP BY ALL
)
WHERE events_first <> events_last OR amount_first <> amount_last
