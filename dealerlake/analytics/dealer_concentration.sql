WITH totals AS (
    SELECT _periodo, ruc_entidad, coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS monto_total
    FROM {{layers/curated_rows}}
    WHERE ruc_entidad <> ''
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER largest_first AS rank_no,
    (sum(monto_total) OVER largest_first)::DECIMAL(28, 2) AS cumulative_amount,
    cumulative_amount::DOUBLE / nullif(sum(monto_total) OVER (PARTITION BY _periodo), 0)
        AS cumulative_share
FROM totals
WINDOW largest_first AS (PARTITION BY _periodo ORDER BY monto_total DESC, ruc_entidad)
