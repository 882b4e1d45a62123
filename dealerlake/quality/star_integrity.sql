WITH facts AS {{layers/facts}},
uses AS (
    UNPIVOT (SELECT _periodo, COLUMNS('^sk_') FROM facts) ON COLUMNS('^sk_') INTO NAME kind VALUE sk
), members (_periodo, kind, sk) AS (
    SELECT _periodo, 'sk_fecha', sk_fecha FROM {{layers/date_dimension}}
    UNION ALL SELECT _periodo, 'sk_cliente', sk_cliente FROM {{layers/customer_dimension}}
    UNION ALL SELECT _periodo, 'sk_entidad', sk_entidad FROM {{layers/dealer_dimension}}
    UNION ALL SELECT _periodo, 'sk_canal', sk_canal FROM {{layers/channel_dimension}}
), findings (_periodo, finding) AS (
    SELECT _periodo, kind FROM uses ANTI JOIN members USING (_periodo, kind, sk)
    UNION ALL SELECT _periodo, 'unused' FROM members ANTI JOIN uses USING (_periodo, kind, sk)
    UNION ALL SELECT _periodo, 'repeated' FROM (
        FROM members EXCEPT ALL SELECT DISTINCT * FROM members
    )
)
SELECT
    _periodo,
    count(fact_id) AS facts,
    count(fact_id) - count(DISTINCT fact_id) AS repeated_fact_ids,
    count(*) FILTER (finding = 'sk_fecha') AS orphan_fecha,
    count(*) FILTER (finding = 'sk_cliente') AS orphan_cliente,
    count(*) FILTER (finding = 'sk_entidad') AS orphan_entidad,
    count(*) FILTER (finding = 'sk_canal') AS orphan_canal,
    count(*) FILTER (finding = 'repeated') AS repeated_dim_keys,
    count(*) FILTER (finding = 'unused') AS unused_dim_rows
FROM (FROM facts UNION ALL BY NAME FROM findings)
GROUP BY _periodo
