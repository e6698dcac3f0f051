"""Output storage: shared scratch space, Parquet tables with atomic writes, and databases."""
