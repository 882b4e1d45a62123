WITH requests AS {{layers/curated_by_load}},
facts AS {{layers/keyed_facts}},
resends AS (SELECT * FROM {{sources/ordered_loads}} WHERE _from_first > 1),
later AS (SELECT * FROM facts SEMI JOIN resends USING (_load_id)),
earlier AS (
    SELECT facts.* REPLACE (resends._load_id AS _load_id)
    FROM facts JOIN resends ON facts._load_id = _previous_load_id
)
SELECT
    coalesce(later._load_id, earlier._load_id) AS load_id,
    coalesce(later._periodo, earlier._periodo) AS _periodo,
    coalesce(later.telefono, earlier.telefono) AS telefono,
    coalesce(later.fecha, earlier.fecha) AS fecha,
    CASE WHEN earlier.fact_id IS NULL THEN 'insert' WHEN later.fact_id IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    earlier.fact_id AS old_fact_id,
    later.fact_id AS new_fact_id,
    earlier.monto_total AS old_monto_total,
    later.monto_total AS new_monto_total
FROM earlier
FULL JOIN later
    ON earlier._load_id = later._load_id
    AND earlier.telefono IS NOT DISTINCT FROM later.telefono
    AND earlier.fecha IS NOT DISTINCT FROM later.fecha
WHERE earlier._record_hash IS DISTINCT FROM later._record_hash
