SELECT * FROM {{layers/curated_rows}} WHERE dq_tel_len_9 AND telefono_cliente <> '999999999'
