-- Bronze rows of every load, with the load's place in its period.
WITH delivered AS (
    SELECT lines.* EXCLUDE (load_id), loads.*
    FROM (
        SELECT
            load_id,
            nullif(COLUMNS(* EXCLUDE (load_id)), ''),
            sha256(array_to_string(
                [coalesce(field, '') FOR field IN [*COLUMNS(* EXCLUDE (load_id))]], '||'
            )) AS _record_hash
        FROM report_rows
    ) AS lines
    JOIN {{sources/ordered_loads}} AS loads ON load_id = _load_id
)
SELECT * EXCLUDE (_record_hash), _record_hash FROM {{layers/event_times}}
