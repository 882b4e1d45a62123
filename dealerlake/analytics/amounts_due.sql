WITH dealers AS MATERIALIZED {{analytics/resolved_dealers}},
entries AS (
    SELECT
        dealer_key,
        _periodo,
        request.monto_total AS earned,
        CASE WHEN days_kept <= 90 THEN request.monto_total END AS clawback
    FROM {{layers/curated_rows}} AS request
    LEFT JOIN {{analytics/relapses}} USING (_periodo, telefono_cliente, fecha_evento)
    JOIN dealers
        ON dealers.ruc_entidad IS NOT DISTINCT FROM nullif(request.ruc_entidad, '')
        AND dealers.entidad IS NOT DISTINCT FROM nullif(request.entidad, '')
    UNION ALL BY NAME
    SELECT dealer_key, periodo AS _periodo, payment_id, amount_cents::DECIMAL(28, 0) * 0.01 AS paid
    FROM dealer_payments
    LEFT JOIN (SELECT DISTINCT ruc_entidad, dealer_key FROM dealers WHERE length(ruc_entidad) = 11)
        ON ruc_entidad = regexp_replace(ruc, '[^0-9]', '', 'g')
    WHERE status = 'paid'
), totals AS (
    SELECT
        dealer_key,
        _periodo,
        coalesce(sum(earned), 0)::DECIMAL(28, 2) AS earned,
        coalesce(sum(clawback), 0)::DECIMAL(28, 2) AS clawback,
        count(payment_id) AS payments,
        coalesce(sum(paid), 0)::DECIMAL(28, 2) AS paid
    FROM entries
    GROUP BY ALL
)
SELECT
    *,
    (earned - clawback - paid)::DECIMAL(28, 2) AS due,
    (sum(due) OVER (PARTITION BY dealer_key ORDER BY _periodo))::DECIMAL(28, 2) AS balance
FROM totals
