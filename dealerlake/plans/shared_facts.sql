WITH sourced AS (
    SELECT 1 AS place, 'report' AS origin, * FROM {{layers/curated_rows}}
    UNION ALL BY NAME SELECT 2 AS place, 'offices' AS origin, * FROM {{landing/curated_offices}}
    UNION ALL BY NAME SELECT 3 AS place, 'claims' AS origin, * FROM {{layers/curated_claims}}
), numbered AS (
    SELECT
        *,
        CASE WHEN dq_fecha_valida AND dq_tel_len_9 AND telefono_cliente <> '999999999' THEN 0
            ELSE row_number() OVER () END AS apart
    FROM sourced
)
SELECT
    origin,
    source_name,
    _periodo,
    telefono_cliente AS telefono,
    fecha_evento AS fecha,
    sha256(concat(
        telefono_cliente, '||', fecha_evento, '||', make_timestamp(epoch_us(ts_evento)), '||', _periodo
    )) AS fact_id,
    sha256(concat(fecha_evento)) AS sk_fecha,
    sha256(concat(telefono_cliente)) AS sk_cliente,
    sha256(concat(ruc_entidad, '||', entidad)) AS sk_entidad,
    sha256(concat(canal)) AS sk_canal,
    ts_evento,
    monto_total,
    total,
    _record_hash,
    count(*) OVER request AS source_rows,
    count(*) FILTER (place = 3) OVER request AS claims,
    arg_min_null(total, _periodo) FILTER (place = 3) OVER request AS claimed_total
FROM numbered
WINDOW request AS (PARTITION BY telefono_cliente, fecha_evento, apart)
QUALIFY row_number() OVER (request ORDER BY place, _periodo, source_name) = 1
