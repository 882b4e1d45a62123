WITH bronze_rows AS {{layers/claims_history}}
SELECT * FROM {{layers/cleaned_rows}}
