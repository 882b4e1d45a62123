SELECT
    make_timestamp(epoch_us(ts_evento))::DATE AS event_day,
    nullif(ruc_entidad, '') AS ruc_entidad,
    count(*) AS claims,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS total,
    max(ts_evento) AS last_event
FROM (SELECT DISTINCT ON (_record_hash) * FROM {{layers/cleaned_claims}})
WHERE ts_evento IS NOT NULL
GROUP BY ALL
