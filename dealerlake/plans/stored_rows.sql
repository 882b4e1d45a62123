-- One row per row of the nine tables, after all loads were processed.
SELECT 'historico' AS table_name, _periodo, NULL::DECIMAL(18, 2) AS monto_total
FROM {{layers/history_rows}}
UNION ALL SELECT 'snapshot', _periodo, NULL FROM {{layers/snapshot_rows}}
UNION ALL SELECT 'vigente', _periodo, NULL FROM {{layers/current_rows}}
UNION ALL SELECT 'curated', _periodo, monto_total FROM {{layers/curated_rows}}
UNION ALL SELECT 'dim_fecha', _periodo, NULL FROM {{layers/date_dimension}}
UNION ALL SELECT 'dim_cliente', _periodo, NULL FROM {{layers/customer_dimension}}
UNION ALL SELECT 'dim_entidad', _periodo, NULL FROM {{layers/dealer_dimension}}
UNION ALL SELECT 'dim_canal', _periodo, NULL FROM {{layers/channel_dimension}}
UNION ALL SELECT 'fact_bajas_retenciones', _periodo, monto_total FROM {{layers/facts}}
