"""Storage layer: Parquet tables partitioned by period, and per-run scratch space."""
