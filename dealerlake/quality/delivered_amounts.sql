SELECT
    *,
    nullif(trim(cell, ' '), '') AS written,
    CASE WHEN regexp_full_match(cell, '[\s\v]*[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?[\s\v]*')
        THEN TRY_CAST(replace(cell, ',', '.') AS DECIMAL(18, 2)) END AS number
FROM {{quality/delivered_cells}}
WHERE column_name IN ('monto_total', 'monto_operador', 'monto_rp', 'monto_retail', 'total')
