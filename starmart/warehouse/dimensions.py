"""The date, product and customer dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_attributes, to_day
from starmart.operators.frames import count_table_rows
from starmart.operators.validation import clean_string_columns, add_missing_columns
from starmart.schemas import (
    BILLING_COLUMNS,
    CLEAN_USERS,
    DIM_CALENDAR,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_USER,
)
from starmart.sinks.loads import append_missing, make_primary_key_check
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per distinct order date, with its calendar attributes."""
    dates = orders.select(to_day("created_at").alias("date")).dropna().distinct()
    return dates.withColumns(calendar_attributes("date"))


def build_calendar_dimension(orders: DataFrame, until: date | None = None) -> DataFrame:
    """Return one row per day from the first order to the last, or to ``until`` if that is later."""
    start_day = F.unix_date(F.min(to_day("created_at")))
    end_day = F.unix_date(F.greatest(F.max(to_day("created_at")), F.lit(until)))
    epoch_days = orders.agg(F.explode(F.sequence(start_day, end_day)).alias("number"))
    dates = epoch_days.select(F.date_from_unix_date("number").alias("date"))
    return dates.withColumns(calendar_attributes("date"))


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Return distinct products with trimmed names. No source has a category or description."""
    cleaned = clean_string_columns(
        products.select("product_id", "product_name")
    ).distinct()
    return add_missing_columns(cleaned, DIM_PRODUCT)


def build_user_dimension(users: DataFrame) -> DataFrame:
    """Return distinct users, with strings trimmed and empty strings converted to null."""
    return clean_string_columns(users.select(*DIM_USER.columns)).distinct()


def run_load_dim_date(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new order dates to the date dimension and log its row count in ``load_counts``."""
    store = Store(spark, output_dir)
    table = store.table(DIM_DATE)
    append_missing(table, build_date_dimension(Shop(spark, source_dir).orders))
    dimension = table.read()
    row_counts = count_table_rows({DIM_DATE.name: dimension})
    store.table("load_counts").append(
        row_counts.withColumn("table_version", F.lit(table.version()))
    )
    return dimension


def run_build_calendar(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    until: date | None = None,
) -> DataFrame:
    """Write a calendar covering the full order date range, including days without orders.

    ``until`` extends the range to cover returns and forecasts dated after the last order.
    """
    calendar = build_calendar_dimension(Shop(spark, source_dir).orders, until)
    return Store(spark, output_dir).table(DIM_CALENDAR).replace(calendar)


def run_load_dim_product(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the products and append new ones to the product dimension."""
    table = Store(spark, output_dir).table(DIM_PRODUCT)
    append_missing(
        table,
        build_product_dimension(Shop(spark, source_dir).products),
        make_primary_key_check(table),
    )
    return table.read()


def run_load_dim_user(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    with_billing: bool = False,
) -> DataFrame:
    """Write ``clean_users`` and append new users to the customer dimension.

    The dimension's billing columns stay null unless ``with_billing`` is set.
    """
    store = Store(spark, output_dir)
    clean_table = store.table(CLEAN_USERS)
    dim_table = store.table(DIM_USER)
    users = build_user_dimension(Shop(spark, source_dir).users)
    users = clean_table.replace(users, check=make_primary_key_check(clean_table))
    if not with_billing:
        users = add_missing_columns(users.drop(*BILLING_COLUMNS), DIM_USER)
    append_missing(dim_table, users)
    return dim_table.read()
