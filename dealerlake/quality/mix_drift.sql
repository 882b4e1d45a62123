WITH shares AS (
    SELECT
        _periodo AS period, column_name, coalesce(upper(cell), '') AS category,
        count(*) / sum(count(*)) OVER (PARTITION BY _periodo, column_name) AS share
    FROM {{layers/curated_rows}}
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (canal, estado, motivo, ruc_entidad))
    GROUP BY _periodo, column_name, category
), pairs AS {{layers/period_pairs}}
SELECT
    _periodo,
    previous_periodo,
    column_name,
    sum(abs(coalesce(later.share, 0) - coalesce(earlier.share, 0))) / 2 AS distance,
    count(*) FILTER (earlier.share IS NULL) AS new_values,
    count(*) FILTER (later.share IS NULL) AS lost_values
FROM (FROM pairs JOIN shares ON period = _periodo) AS later
FULL JOIN (FROM pairs JOIN shares ON period = previous_periodo) AS earlier
    USING (_periodo, previous_periodo, column_name, category)
GROUP BY ALL
