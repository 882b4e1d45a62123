SELECT DISTINCT
    nullif(ruc_entidad, '') AS ruc_entidad,
    nullif(entidad, '') AS entidad,
    sha256(concat(ruc_entidad, '||', entidad)) AS sk_entidad,
    _periodo
FROM {{layers/curated_rows}}
