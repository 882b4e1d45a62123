-- Each load cleaned and deduplicated by itself.
SELECT * FROM {{layers/cleaned_history}}
QUALIFY row_number() OVER (
    PARTITION BY _load_id, telefono_cliente, fecha_evento
    ORDER BY ts_evento DESC NULLS LAST, _record_hash DESC
) = 1
