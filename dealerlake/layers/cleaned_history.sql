WITH bronze_rows AS {{layers/loaded_rows}}
SELECT * FROM {{layers/cleaned_rows}}
