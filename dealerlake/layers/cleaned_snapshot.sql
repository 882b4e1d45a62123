WITH bronze_rows AS {{layers/snapshot_rows}}
SELECT * FROM {{layers/cleaned_rows}}
