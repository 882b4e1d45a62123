-- Only the newest load is run, so the history holds the snapshot once per run.
SELECT
    name AS table_name,
    count(_periodo) AS rows_first,
    count(_periodo) * CASE name WHEN 'historico' THEN 2 ELSE 1 END AS rows_second,
    CASE WHEN name IN ('curated', 'fact_bajas_retenciones')
        THEN coalesce(sum(monto_total), 0)::DECIMAL(28, 2) END AS monto_total
FROM unnest([
    'historico', 'snapshot', 'vigente', 'curated',
    'dim_fecha', 'dim_cliente', 'dim_entidad', 'dim_canal', 'fact_bajas_retenciones'
]) AS names (name)
LEFT JOIN {{plans/stored_rows}} AS held
    ON held.table_name = replace(name, 'historico', 'snapshot') AND _periodo = '2025-03'
GROUP BY name
