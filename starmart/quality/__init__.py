"""Data quality checks, audits and repairs for the source tables."""
