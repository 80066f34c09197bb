"""Readers for the CSV feeds, the loaded Parquet tables and generic activity logs."""
