WITH bronze_rows AS {{layers/current_rows}}
SELECT * FROM {{layers/cleaned_rows}}
