WITH bronze_rows AS (
    SELECT *, telf_cliente AS _phone, fecha AS _date, monto_total AS _amount
    FROM {{layers/snapshot_rows}}
), unreadable AS (
    SELECT _record_hash FROM {{quality/delivered_amounts}}
    WHERE written IS NOT NULL AND number IS NULL
), judged AS (
    SELECT
        _periodo, _record_hash, _phone AS telf_cliente, _date AS fecha, _amount AS monto_total,
        concat_ws(
            ',',
            CASE WHEN NOT dq_tel_no_nulo THEN 'no_phone' END,
            CASE WHEN dq_tel_no_nulo AND NOT dq_tel_len_9 THEN 'phone_length' END,
            CASE WHEN NOT dq_fecha_valida THEN 'bad_date' END,
            CASE WHEN _record_hash IN (FROM unreadable) THEN 'bad_amount' END
        ) AS reasons
    FROM {{layers/cleaned_rows}}
)
SELECT *, count(*) AS copies FROM judged WHERE reasons <> '' GROUP BY ALL
