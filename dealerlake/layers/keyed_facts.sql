-- One fact for each row of `requests`.
SELECT
    sha256(concat(
        telefono_cliente, '||', fecha_evento, '||',
        make_timestamp(epoch_us(ts_evento)), '||', _periodo
    )) AS fact_id,
    sha256(concat(fecha_evento)) AS sk_fecha,
    sha256(concat(telefono_cliente)) AS sk_cliente,
    sha256(concat(ruc_entidad, '||', entidad)) AS sk_entidad,
    sha256(concat(canal)) AS sk_canal,
    fecha_evento AS fecha,
    telefono_cliente AS telefono,
    ts_evento, monto_total, monto_operador, monto_rp, monto_retail, total,
    1 AS conteo_evento,
    COLUMNS('^_(record_hash|source_file|ingestion_ts|periodo|load_id)$')
FROM requests
