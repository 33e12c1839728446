"""String cleaning and strict casting of strings to typed values."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def trim_to_null(column: str) -> Column:
    """Trim leading and trailing spaces (U+0020), returning null if the result is empty."""
    return F.nullif(F.trim(column), F.lit(""))


def strip_query_string(column: str) -> Column:
    """Remove the query string from a URL column."""
    return F.substring_index(column, "?", 1)


def normalize_email(column: str) -> Column:
    """Trim an email and lowercase its ASCII letters, returning null if it has no ``@``."""
    normalized = F.translate(
        F.trim(column), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(F.col(column).contains("@"), normalized)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if it is malformed or out of range.

    A plain cast would accept padding, a timestamp with no time part, or excess decimal places,
    which would mask a corrupt export.
    """
    if isinstance(data_type, StringType):
        return text
    return F.when(
        text.rlike(rf"\A{get_type_pattern(data_type)}\z"), text.try_cast(data_type)
    )


def get_type_pattern(data_type: DataType) -> str:
    """Return a regex, with no capturing groups, for the accepted string format of a type."""
    if isinstance(data_type, IntegralType):
        return r"-?[0-9]+"
    if isinstance(data_type, DecimalType):
        return rf"-?[0-9]+(?:\.[0-9]{{0,{data_type.scale}}})?"
    if isinstance(data_type, DateType):
        return _DAY_PATTERN
    if isinstance(data_type, TimestampNTZType):
        return _DAY_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
    raise TypeError(f"no written form is defined for {data_type.simpleString()}")
