SELECT DISTINCT nullif(canal, '') AS canal, sha256(concat(canal)) AS sk_canal, _periodo
FROM {{layers/curated_rows}}
