"""A star-schema warehouse and its analytics for a web shop, written as PySpark jobs."""

__version__ = "0.1.0"
