WITH requests AS {{analytics/real_line_requests}}
SELECT *, (cancelled_on - fecha_evento)::INT AS days_kept
FROM (
    SELECT
        _periodo, telefono_cliente, fecha_evento, ruc_entidad, monto_total,
        (
            SELECT min(later.fecha_evento) FROM requests AS later
            WHERE later.telefono_cliente = kept.telefono_cliente
                AND later.fecha_evento > kept.fecha_evento
                AND upper(later.estado) = 'BAJA'
        ) AS cancelled_on
    FROM requests AS kept
    WHERE upper(estado) = 'RETENIDO' AND fecha_evento IS NOT NULL
)
