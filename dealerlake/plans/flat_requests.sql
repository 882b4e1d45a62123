SELECT
    _periodo, _record_hash, fact_id, ts_evento, monto_total,
    dates.fecha, anio_mes, dia_semana, semana_anio, customers.telefono, ruc_entidad, entidad, canal
FROM {{layers/facts}}
LEFT JOIN {{layers/date_dimension}} AS dates USING (sk_fecha, _periodo)
LEFT JOIN {{layers/customer_dimension}} AS customers USING (sk_cliente, _periodo)
LEFT JOIN {{layers/dealer_dimension}} USING (sk_entidad, _periodo)
LEFT JOIN {{layers/channel_dimension}} USING (sk_canal, _periodo)
