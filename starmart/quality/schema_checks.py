"""Schema validation reports for source tables and imports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import union_all
from starmart.operators.validation import (
    profile_columns,
    clean_string_columns,
    too_long,
    uncastable,
)
from starmart.schemas import INT, SESSION_IMPORTS, SESSIONS, SOURCE_TABLES, TableSpec
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop


def profile_typed_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each column's length limit and its counts of rows, nulls and length violations."""
    metrics = {
        "max_length": lambda name: F.lit(spec.max_lengths.get(name)).cast(INT),
        "filled": F.count,
        "too_long": lambda name: F.count_if(too_long(spec, name)),
    }
    return profile_columns(df, spec.columns, metrics).select(
        F.lit(spec.name).alias("table_name"),
        "column_name",
        "max_length",
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
        "too_long",
    )


def profile_text_import(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count empty values, cast failures and length violations per column of an all-string import.

    Values are trimmed first. An empty value is a violation only in a key column.
    """
    metrics = {
        "null_count": lambda name: F.count_if(F.isnull(name)),
        "forbidden_nulls": lambda name: F.count_if(F.isnull(name) & (name in spec.key)),
        "uncastable": lambda name: F.count_if(uncastable(spec, name)),
        "too_long": lambda name: F.count_if(too_long(spec, name)),
    }
    return profile_columns(clean_string_columns(df), spec.columns, metrics).drop(
        "row_count"
    )


def profile_sources(shop: Shop) -> DataFrame:
    """Return the column profiles of all seven source tables."""
    return union_all(
        profile_typed_table(shop.table(spec), spec) for spec in SOURCE_TABLES
    )


def run_validate_source_schemas(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fail on a missing source column or type mismatch, then report nulls and length violations."""
    shop = Shop(spark, source_dir)
    shop.verify_schemas()
    return (
        Store(spark, output_dir)
        .table("source_column_report")
        .replace(profile_sources(shop))
    )


def run_validate_session_import(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report violations of the sessions schema in the imported session spreadsheets."""
    report = profile_text_import(
        Shop(spark, source_dir).table(SESSION_IMPORTS), SESSIONS
    )
    return Store(spark, output_dir).table("session_import_report").replace(report)
