SELECT _periodo, nullif(ruc_entidad, '') AS dealer, entidad
FROM {{layers/curated_rows}}
WHERE entidad <> ''
GROUP BY _periodo, dealer, entidad
QUALIFY row_number() OVER (PARTITION BY _periodo, dealer ORDER BY count(*) DESC, entidad) = 1
