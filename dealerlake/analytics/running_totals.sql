WITH days AS (
    SELECT
        nullif(ruc_entidad, '') AS ruc_entidad,
        fecha_evento,
        count(*) AS events,
        coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS monto_total
    FROM {{layers/curated_rows}}
    WHERE fecha_evento IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (sum(monto_total) OVER month_so_far)::DECIMAL(28, 2) AS month_to_date,
    (sum(events) OVER last_week)::BIGINT AS events_7d,
    (sum(monto_total) OVER last_week)::DECIMAL(28, 2) AS amount_7d
FROM days
WINDOW
    month_so_far AS (PARTITION BY ruc_entidad, last_day(fecha_evento) ORDER BY fecha_evento),
    last_week AS (PARTITION BY ruc_entidad ORDER BY fecha_evento RANGE INTERVAL 6 DAYS PRECEDING)
