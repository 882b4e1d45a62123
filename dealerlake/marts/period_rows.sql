SELECT * FROM {{layers/curated_rows}} WHERE _periodo = '2025-03'
