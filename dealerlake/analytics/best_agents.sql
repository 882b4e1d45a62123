WITH agents AS (
    SELECT
        _periodo, ruc_entidad, lower(usuario) AS usuario,
        count(*) AS decided,
        count(*) FILTER (upper(estado) = 'RETENIDO') AS retained
    FROM {{layers/curated_rows}}
    WHERE upper(estado) IN ('BAJA', 'RETENIDO') AND ruc_entidad <> '' AND usuario <> ''
    GROUP BY ALL
)
SELECT
    _periodo, ruc_entidad, usuario,
    (row_number() OVER (dealer ORDER BY retained DESC, decided, usuario))::INT AS rank_no,
    decided,
    retained,
    retained / decided AS retention_rate,
    sum(retained) OVER dealer / sum(decided) OVER dealer AS dealer_rate
FROM agents
WINDOW dealer AS (PARTITION BY _periodo, ruc_entidad)
QUALIFY rank_no <= 3
