"""Readers for Parquet sources, CSV files and database tables, all with explicit schemas."""
