WITH horizon AS (
    SELECT last_day((max(periodo) || '-01')::DATE) AS day
    FROM report_loads
    WHERE regexp_full_match(periodo, '\d{4}-(0[1-9]|1[0-2])')
)
SELECT
    _periodo,
    nullif(ruc_entidad, '') AS ruc_entidad,
    count(*) AS retentions,
    count(*) FILTER (days_kept <= 90) AS early_cancellations,
    count(*) FILTER (
        coalesce(days_kept > 90, true) AND fecha_evento + 90 > (SELECT day FROM horizon)
    ) AS too_recent,
    coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS paid_amount,
    coalesce(sum(monto_total) FILTER (days_kept <= 90), 0)::DECIMAL(28, 2) AS clawback_amount
FROM {{analytics/relapses}}
GROUP BY 1, 2
