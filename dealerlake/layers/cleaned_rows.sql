-- Silver's rules over the rows of `bronze_rows`, without deduplication.
WITH trimmed AS (
    SELECT trim(COLUMNS('^[^_]'), ' '), COLUMNS('^_') FROM bronze_rows
), typed AS (
    SELECT
        COLUMNS(lambda name: NOT regexp_matches(name, '^(monto_|total$|ruc_entidad$)')),
        TRY_CAST(regexp_extract(
            replace(COLUMNS('^(monto_|total$)'), ',', '.'),
            '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$',
            1
        ) AS DECIMAL(18, 2)),
        regexp_replace(ruc_entidad, '[^0-9]', '', 'g') AS ruc_entidad,
        _fecha_evt AS fecha_evento,
        _hora_evt AS ts_evento,
        regexp_replace(regexp_replace(telf_cliente, '[^0-9]', '', 'g'), '^51(\d{9})$', '\1')
            AS telefono_cliente
    FROM trimmed
)
SELECT
    *,
    coalesce(telefono_cliente <> '', false) AS dq_tel_no_nulo,
    coalesce(length(telefono_cliente) = 9, false) AS dq_tel_len_9,
    fecha_evento IS NOT NULL AS dq_fecha_valida,
    dq_tel_no_nulo AND dq_fecha_valida AS dq_key_ok,
    dq_tel_no_nulo::INT + dq_tel_len_9::INT + dq_fecha_valida::INT AS dq_score
FROM typed
