"""Shared column expressions for dates, monetary amounts and text."""
