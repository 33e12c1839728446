"""Exceptions that fail a job before it publishes invalid data."""


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


class IntegrityError(ValueError):
    """Raised when rows fail a key, referential integrity or reconciliation check."""
