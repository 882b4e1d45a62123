"""Analytics on curated requests: dealers, customers, dashboards and source reconciliation."""
