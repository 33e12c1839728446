"""Schema validation and casts that conform a DataFrame to a table spec."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from starmart.errors import SchemaError
from starmart.functions.text import strict_cast, trim_to_null
from starmart.schemas import TableSpec


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")


def upcast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns, upcasting narrower integers; raise on any other mismatch."""
    integer_types = [ByteType(), ShortType(), IntegerType(), LongType()]
    casts = {
        field.name: F.col(field.name).cast(target_type)
        for field in df.schema
        if (target_type := spec.columns.get(field.name)) in integer_types
        and field.dataType in integer_types[: integer_types.index(target_type)]
    }
    df = df.withColumns(casts)
    require_schema(df, spec.schema, spec.name)
    return df.select(*spec.columns)


def add_missing_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in order, adding missing ones as typed nulls, then any extras."""
    declared_cols = [
        F.col(name) if name in df.columns else F.lit(None).cast(data_type).alias(name)
        for name, data_type in spec.columns.items()
    ]
    return df.select(
        *declared_cols, *[name for name in df.columns if name not in spec.columns]
    )


def converted(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the declared columns cast to their types. An uncastable value fails the job."""

    def cast_or_raise(name: str) -> Column:
        cast_value = F.col(name).try_cast(spec.columns[name])
        cast_failed = F.col(name).isNotNull() & cast_value.isNull()
        message = F.concat(
            F.lit(f"{spec.name}.{name} cannot hold "), F.col(name).cast("string")
        )
        return (
            F.when(cast_failed, F.raise_error(message))
            .otherwise(cast_value)
            .alias(name)
        )

    return add_missing_columns(df, spec).select(
        [cast_or_raise(name) for name in spec.columns]
    )


def clean_string_columns(df: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim all string columns except those in ``keep``, converting empty strings to null."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: trim_to_null(name) for name in string_cols if name not in keep}
    )


def cast_string_columns(spec: TableSpec) -> dict[str, Column]:
    """Return expressions that cast each declared column from string to its declared type."""
    return {
        name: strict_cast(F.col(name), data_type)
        for name, data_type in spec.columns.items()
    }


def too_long(spec: TableSpec, name: str) -> Column:
    """Return whether a value exceeds its column's maximum length in code points."""
    if name not in spec.max_lengths:
        return F.lit(False)
    return F.isnotnull(name) & (F.length(name) > spec.max_lengths[name])


def uncastable(spec: TableSpec, name: str) -> Column:
    """Return whether a non-null string cannot be cast to its column's declared type."""
    if isinstance(spec.columns[name], StringType):
        return F.lit(False)
    return F.isnotnull(name) & F.isnull(strict_cast(F.col(name), spec.columns[name]))


def is_valid_row(spec: TableSpec) -> Column:
    """Return whether a row of strings has a non-null key and passes the type and length checks."""
    violations = [
        *[F.isnull(name) for name in spec.key],
        *[uncastable(spec, name) for name in spec.columns],
        *[too_long(spec, name) for name in spec.max_lengths],
    ]
    return ~reduce(operator.or_, violations)


def profile_columns(
    df: DataFrame,
    columns: Iterable[str],
    metrics: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return one row per ``column_name`` with ``row_count`` and each metric, in a single scan."""
    column_stats = [
        F.struct(F.lit(name), *[metric(name) for metric in metrics.values()])
        for name in columns
    ]
    summary = df.agg(F.count("*"), F.array(*column_stats)).toDF("row_count", "entries")
    report = summary.select(F.inline("entries"), "row_count")
    return report.toDF("column_name", *metrics, "row_count")
