SELECT telefono_cliente, count(*) AS bajas
FROM {{marts/period_rows}}
GROUP BY ALL
ORDER BY bajas DESC, telefono_cliente NULLS FIRST
LIMIT 50
