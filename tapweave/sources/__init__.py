"""Readers for catalog tables, Parquet directories and CSV extracts."""
