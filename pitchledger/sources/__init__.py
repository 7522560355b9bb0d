"""Readers and writers for Parquet tables, CSV files, team folders and model stores."""
