WITH checked AS (
    SELECT
        *,
        monto_operador::DECIMAL(28, 2) + monto_rp + monto_retail AS shares,
        abs(monto_total - shares) > 0.05 AS split_is_off,
        abs(monto_total::DECIMAL(28, 2) * 1.18 - total) > 0.05 AS tax_is_off,
        split_is_off AND tax_is_off AND abs(shares * 1.18 - total) <= 0.05 AS is_mistyped
    FROM {{layers/curated_rows}}
)
SELECT
    _periodo,
    nullif(ruc_entidad, '') AS ruc_entidad,
    count(*) AS events,
    count(*) FILTER (split_is_off) AS split_mismatches,
    count(*) FILTER (tax_is_off) AS tax_mismatches,
    count(*) FILTER (is_mistyped) AS mistyped,
    coalesce(sum(monto_total - shares) FILTER (is_mistyped), 0)::DECIMAL(28, 2) AS overstated_amount
FROM checked
GROUP BY ALL
