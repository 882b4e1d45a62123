"""Data quality checks for source data, data lost in cleaning, and the resulting star schema."""
