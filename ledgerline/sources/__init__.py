"""Readers and writers for Parquet tables, CSV files and atomically committed outputs."""
