"""Readers: raw Parquet tables and landed CSV files."""
