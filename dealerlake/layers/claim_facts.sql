WITH requests AS (
    SELECT
        *,
        NULL::VARCHAR AS canal,
        NULL::DECIMAL(18, 2) AS monto_total,
        NULL::DECIMAL(18, 2) AS monto_operador,
        NULL::DECIMAL(18, 2) AS monto_rp,
        NULL::DECIMAL(18, 2) AS monto_retail
    FROM {{layers/curated_claims}}
)
SELECT COLUMNS('^[^_]'), _record_hash, _ingestion_ts, _periodo FROM {{layers/keyed_facts}}
