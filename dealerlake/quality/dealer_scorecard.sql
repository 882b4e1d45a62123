SELECT
    _periodo,
    nullif(ruc_entidad, '') AS ruc_entidad,
    count(*) AS row_count,
    count(*) FILTER (dq_score = 0) AS score_0,
    count(*) FILTER (dq_score = 1) AS score_1,
    count(*) FILTER (dq_score = 2) AS score_2,
    count(*) FILTER (dq_score = 3) AS score_3,
    count(*) FILTER (NOT dq_tel_no_nulo) AS no_phone,
    count(*) FILTER (NOT dq_tel_len_9) AS not_nine_digits,
    count(*) FILTER (NOT dq_fecha_valida) AS no_date,
    avg(dq_key_ok::INT) AS key_ok_share,
    avg(dq_score) AS mean_score
FROM {{layers/curated_rows}}
GROUP BY ALL
