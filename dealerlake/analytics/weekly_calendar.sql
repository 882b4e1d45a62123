SELECT
    date_trunc('week', fecha_evento)::DATE AS week_start,
    weekofyear(fecha_evento)::INT AS semana_anio,
    nullif(canal, '') AS canal,
    count(*) FILTER (isodow(fecha_evento) = 1) AS n_mon,
    count(*) FILTER (isodow(fecha_evento) = 2) AS n_tue,
    count(*) FILTER (isodow(fecha_evento) = 3) AS n_wed,
    count(*) FILTER (isodow(fecha_evento) = 4) AS n_thu,
    count(*) FILTER (isodow(fecha_evento) = 5) AS n_fri,
    count(*) FILTER (isodow(fecha_evento) = 6) AS n_sat,
    count(*) FILTER (isodow(fecha_evento) = 7) AS n_sun,
    count(*) AS bajas,
    coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS monto_total
FROM {{layers/curated_rows}}
WHERE fecha_evento IS NOT NULL
GROUP BY ALL
