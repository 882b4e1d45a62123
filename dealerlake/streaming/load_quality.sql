SELECT *, ((20000 * key_ok + row_count) // (2 * row_count)) / 100 AS pct_key_ok
FROM (
    SELECT
        _load_id AS load_id,
        _periodo,
        count(*) AS row_count,
        count(*) FILTER (dq_tel_no_nulo) AS with_phone,
        count(*) FILTER (dq_tel_len_9) AS nine_digits,
        count(*) FILTER (dq_fecha_valida) AS with_date,
        count(*) FILTER (dq_key_ok) AS key_ok,
        count(monto_total) AS with_amount
    FROM {{layers/cleaned_history}}
    GROUP BY ALL
)
