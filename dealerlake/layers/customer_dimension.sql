SELECT DISTINCT telefono_cliente AS telefono, sha256(telefono_cliente) AS sk_cliente, _periodo
FROM {{layers/curated_rows}}
WHERE telefono_cliente <> ''
