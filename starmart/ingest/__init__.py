"""Ingestion jobs for CSV files, spreadsheet imports, extracts and database tables."""
