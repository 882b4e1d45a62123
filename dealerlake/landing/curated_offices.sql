WITH picked AS (
    SELECT
        file_id,
        line_no,
        max(cell) FILTER (clean_name = 'TELF_CLIENTE') AS telf_cliente,
        max(cell) FILTER (clean_name = 'MONTO_TOTAL') AS monto_total,
        max(cell) FILTER (clean_name = 'MONTO_OPERADOR') AS monto_operador,
        max(cell) FILTER (clean_name = 'MONTO_RP') AS monto_rp,
        max(cell) FILTER (clean_name = 'MONTO_RETAIL') AS monto_retail,
        max(cell) FILTER (clean_name = 'TOTAL') AS total,
        arg_max(
            coalesce(cell, '<null>'),
            list_position(['Ruc_Entidad', 'RUC_ENTIDAD', 'RUC', 'Ruc'], clean_name)
        ).nullif('<null>') AS ruc_entidad,
        max(cell) FILTER (clean_name = 'ENTIDAD') AS entidad,
        max(cell) FILTER (clean_name = 'CANAL') AS canal,
        max(cell) FILTER (clean_name = 'ESTADO') AS estado
    FROM {{landing/line_cells}}
    GROUP BY file_id, line_no
), bronze_rows AS (
    SELECT
        picked.* EXCLUDE (file_id, line_no),
        source_name AS _source_name, _periodo, _fecha_evt, _hora_evt, _record_hash
    FROM picked
    JOIN {{landing/bronze_lines}} USING (file_id, line_no)
    JOIN {{landing/file_catalog}} USING (file_id)
    WHERE file_status = 'current'
)
SELECT
    _source_name AS source_name, _periodo, telefono_cliente, fecha_evento, ts_evento,
    monto_total, monto_operador, monto_rp, monto_retail, total,
    ruc_entidad, entidad, canal, estado, COLUMNS('^dq_'), _record_hash
FROM {{layers/cleaned_rows}}
QUALIFY row_number() OVER (
    PARTITION BY _source_name, _periodo, telefono_cliente, fecha_evento
    ORDER BY ts_evento DESC NULLS LAST, _record_hash DESC
) = 1
