SELECT
    _periodo,
    event_month,
    CASE WHEN event_month < _periodo THEN 'late' WHEN event_month = _periodo THEN 'on_time'
        WHEN event_month > _periodo THEN 'future' ELSE 'undated' END AS timing,
    count(*) AS events,
    coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS monto_total,
    count(*) / sum(count(*)) OVER (PARTITION BY _periodo) AS share
FROM (SELECT *, strftime(fecha_evento, '%Y-%m') AS event_month FROM {{layers/curated_rows}})
GROUP BY _periodo, event_month
