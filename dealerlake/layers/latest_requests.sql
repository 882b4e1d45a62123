-- The cleaned rows of `bronze_rows`, one per period, phone and date.
SELECT * FROM {{layers/cleaned_rows}}
QUALIFY row_number() OVER (
    PARTITION BY _periodo, telefono_cliente, fecha_evento
    ORDER BY ts_evento DESC NULLS LAST, _ingestion_ts DESC, _record_hash DESC
) = 1
