SELECT
    _periodo,
    any_value(loads) AS loads,
    count(*) FILTER (table_name = 'historico') AS history_rows,
    count(*) FILTER (table_name = 'snapshot') AS snapshot_rows,
    count(*) FILTER (table_name = 'vigente') AS current_rows,
    count(*) FILTER (table_name = 'curated') AS curated_rows,
    count(*) FILTER (table_name = 'fact_bajas_retenciones') AS fact_rows,
    count(*) FILTER (table_name = 'dim_fecha') AS date_rows,
    count(*) FILTER (table_name = 'dim_cliente') AS customer_rows,
    count(*) FILTER (table_name = 'dim_entidad') AS entity_rows,
    count(*) FILTER (table_name = 'dim_canal') AS channel_rows,
    coalesce(sum(monto_total) FILTER (table_name = 'fact_bajas_retenciones'), 0)::DECIMAL(28, 2)
        AS monto_total
FROM (SELECT periodo AS _periodo, count(*) AS loads FROM report_loads GROUP BY ALL)
LEFT JOIN {{plans/stored_rows}} USING (_periodo)
GROUP BY _periodo
