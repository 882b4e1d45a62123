WITH dealers AS (
    SELECT DISTINCT
        sk_entidad, ruc_entidad, entidad,
        CASE WHEN length(ruc_entidad) = 11 THEN ruc_entidad END AS tax_id,
        nullif(regexp_replace(upper(entidad), '[ .]', '', 'g'), '') AS name_key
    FROM {{layers/dealer_dimension}}
), links AS (
    SELECT sk_entidad AS member, unnest(['id ' || tax_id, 'name ' || name_key]) AS token
    FROM dealers
)
SELECT
    sk_entidad, ruc_entidad, entidad,
    least_member AS dealer_key,
    count(*) OVER (PARTITION BY least_member) AS members,
    count(DISTINCT tax_id) OVER (PARTITION BY least_member) AS tax_ids
FROM dealers JOIN {{operators/linked_members}} ON member = sk_entidad
