SELECT layer, telefono_cliente, fecha_evento, count(*) AS repeticiones
FROM (
    SELECT 'snapshot' AS layer, * FROM {{layers/cleaned_snapshot}}
    UNION ALL BY NAME SELECT 'vigente' AS layer, * FROM {{layers/cleaned_current_rows}}
    UNION ALL BY NAME SELECT 'curated' AS layer, * FROM {{layers/curated_rows}}
)
WHERE _periodo = '2025-03'
GROUP BY layer, telefono_cliente, fecha_evento
QUALIFY repeticiones > 1 AND row_number() OVER (
    PARTITION BY layer
    ORDER BY repeticiones DESC, telefono_cliente NULLS FIRST, fecha_evento NULLS FIRST
) <= 100
