-- One row per row of the snapshot and delivered column.
SELECT _periodo, _record_hash, column_name, cell
FROM {{layers/snapshot_rows}}
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
