SELECT * EXCLUDE (_load_id, _from_first, _from_last, _previous_load_id) FROM {{layers/loaded_rows}}
