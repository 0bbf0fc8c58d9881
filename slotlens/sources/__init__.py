"""Readers and writers for Parquet tables, CSV files, the CSV inbox and persisted results."""
