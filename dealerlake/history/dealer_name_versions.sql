WITH starts AS (
    SELECT * FROM {{history/commonest_names}}
    WHERE dealer IS NOT NULL
    QUALIFY entidad IS DISTINCT FROM lag(entidad) OVER (PARTITION BY dealer ORDER BY _periodo)
)
SELECT
    dealer AS ruc_entidad,
    (row_number() OVER versions)::INT AS version_no,
    entidad,
    _periodo AS valid_from,
    lead(_periodo) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY dealer ORDER BY _periodo)
