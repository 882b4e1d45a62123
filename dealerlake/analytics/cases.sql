WITH contacts AS (
    SELECT
        *,
        coalesce(fecha_evento - lag(fecha_evento) OVER line > 30, true) AS opens,
        row_number() OVER line AS place
    FROM {{analytics/real_line_requests}}
    WHERE fecha_evento IS NOT NULL
    WINDOW line AS (PARTITION BY telefono_cliente ORDER BY fecha_evento, _periodo)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY telefono_cliente ORDER BY place) AS case_no FROM contacts
)
SELECT
    telefono_cliente,
    min(fecha_evento) AS opened_on,
    max(fecha_evento) AS last_contact_on,
    count(*) AS events,
    count(DISTINCT fecha_evento) AS contact_days,
    count(DISTINCT nullif(ruc_entidad, '')) AS dealers,
    count(*) FILTER (upper(estado) = 'RETENIDO') AS retentions,
    arg_max(upper(estado), place) FILTER (estado <> '') AS outcome,
    coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS monto_total
FROM numbered
GROUP BY telefono_cliente, case_no
