"""Readers for the ticketing system's tables in Parquet, databases, snapshots and text dumps."""
