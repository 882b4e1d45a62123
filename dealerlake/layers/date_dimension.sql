SELECT DISTINCT
    fecha_evento AS fecha,
    sha256(fecha_evento::VARCHAR) AS sk_fecha,
    year(fecha_evento)::INT AS anio,
    month(fecha_evento)::INT AS mes,
    day(fecha_evento)::INT AS dia,
    strftime(fecha_evento, '%Y-%m') AS anio_mes,
    strftime(fecha_evento, '%a') AS dia_semana,
    weekofyear(fecha_evento)::INT AS semana_anio,
    _periodo
FROM {{layers/curated_rows}}
WHERE fecha_evento IS NOT NULL
