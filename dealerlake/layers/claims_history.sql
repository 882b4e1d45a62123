-- Bronze rows of the claims. Of their two tax ids the later one counts; both are hashed.
WITH delivered AS (
    SELECT
        nullif(COLUMNS(['telf_cliente', 'fecha', 'hora', 'entidad', 'cliente', 'total']), ''),
        nullif(ruc, '') AS ruc_entidad,
        periodo AS _periodo,
        received_at AS _ingestion_ts,
        source_file AS _source_file,
        sha256(array_to_string(
            [
                coalesce(field, '')
                FOR field IN [*COLUMNS(* EXCLUDE (source_file, periodo, received_at))]
            ],
            '||'
        )) AS _record_hash
    FROM claim_rows
)
SELECT * FROM {{layers/event_times}}
