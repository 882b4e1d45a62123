SELECT *, (snapshot_amount - curated_amount)::DECIMAL(28, 2) AS removed_amount
FROM (
    SELECT
        _periodo,
        CASE
            WHEN NOT dq_tel_no_nulo THEN 'no_phone'
            WHEN telefono_cliente = '999999999' THEN 'filler'
            WHEN fecha_evento IS NULL THEN 'no_date'
            ELSE 'keyed'
        END AS key_class,
        count(*) FILTER (layer = 'snapshot') AS snapshot_rows,
        count(*) FILTER (layer = 'vigente') AS current_rows,
        count(*) FILTER (layer = 'curated') AS curated_rows,
        snapshot_rows - count(DISTINCT _record_hash) AS exact_repeats,
        coalesce(sum(monto_total) FILTER (layer = 'snapshot'), 0)::DECIMAL(28, 2)
            AS snapshot_amount,
        coalesce(sum(monto_total) FILTER (layer = 'curated'), 0)::DECIMAL(28, 2) AS curated_amount
    FROM (
        SELECT 'snapshot' AS layer, * FROM {{layers/cleaned_snapshot}}
        UNION ALL BY NAME SELECT 'vigente' AS layer, * FROM {{layers/cleaned_current_rows}}
        UNION ALL BY NAME SELECT 'curated' AS layer, * FROM {{layers/curated_rows}}
    )
    GROUP BY _periodo, key_class
)
