"""Data marts for period reporting: volumes, rankings, KPIs and data quality checks."""
