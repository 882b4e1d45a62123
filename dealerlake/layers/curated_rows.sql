WITH bronze_rows AS {{layers/current_rows}}
SELECT
    telf_cliente, fecha, hora, monto_total, monto_operador, monto_rp, monto_retail, total,
    ruc_entidad, entidad, canal, estado, usuario, ejecutivo, nombre_cliente, cliente,
    motivo, plan_tarifa, observacion, COLUMNS('^_'),
    fecha_evento, ts_evento, telefono_cliente, COLUMNS('^dq_')
FROM {{layers/latest_requests}}
