"""Readers and writers for Parquet tables, CSV files, delivered file contents and stored results."""
