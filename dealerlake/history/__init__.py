"""Change tracking between deliveries, and tables maintained incrementally across them."""
