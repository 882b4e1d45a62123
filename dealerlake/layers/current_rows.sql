SELECT * FROM {{layers/snapshot_rows}}
QUALIFY row_number() OVER (
    PARTITION BY _periodo, telf_cliente, _fecha_evt
    ORDER BY _hora_evt DESC NULLS LAST, _record_hash DESC
) = 1
