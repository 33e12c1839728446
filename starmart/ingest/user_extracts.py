"""Ingestion of nightly user extracts, which have no primary key and may repeat an account."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import to_day
from starmart.operators.changes import CHANGE_TYPE, INSERT, UPDATE, diff
from starmart.operators.frames import get_first_per_key, union_all
from starmart.operators.joins import skew_join
from starmart.operators.validation import clean_string_columns
from starmart.schemas import (
    BILLING_COLUMNS,
    DIM_USER,
    USER_ATTRIBUTES,
    USER_EXTRACTS,
    USERS,
)
from starmart.sinks.loads import read_or_create
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop
from starmart.warehouse.dimensions import build_user_dimension


def get_latest_accounts(extracts: DataFrame) -> DataFrame:
    """Return the latest cleaned extract for each account, without merging fields across rows.

    A null timestamp is treated as oldest. Ties are broken by attribute values in ascending order,
    so the result does not depend on row order.
    """
    return get_first_per_key(
        clean_string_columns(extracts.dropna(subset="user_id")),
        USERS.key,
        _latest_first_ordering(),
    )


def build_account_history(users: DataFrame, extracts: DataFrame) -> DataFrame:
    """Build the account history as a type 2 slowly changing dimension (SCD2).

    Each ``version`` is effective from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null
    means unbounded. The user table, or an undated extract, provides the initial version. Only each
    day's last extract is kept, which bounds an account's window partition by the number of days.
    """
    dated_extracts = extracts.withColumns(
        {"is_extract": F.lit(True), "valid_from": to_day("extracted_at")}
    )
    snapshots = clean_string_columns(
        union_all([users, dated_extracts]).dropna(subset="user_id")
    )
    latest_first = [F.desc("is_extract"), *_latest_first_ordering()]
    daily_snapshots = get_first_per_key(
        snapshots, ["user_id", "valid_from"], latest_first
    )
    window = Window.partitionBy("user_id").orderBy("valid_from")
    attributes = F.struct(*USER_ATTRIBUTES)
    flagged = daily_snapshots.withColumn(
        "is_new", ~attributes.eqNullSafe(F.lag(attributes).over(window))
    )
    return flagged.where("is_new").select(
        "user_id",
        F.row_number().over(window).alias("version"),
        *USER_ATTRIBUTES,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    )


def join_orders_to_history(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Point-in-time join each order to the billing details effective on its order date.

    ``status`` is 'linked' for a match, otherwise 'unknown_user', 'undated' or 'too_early'. Each
    user's versions are unioned with their distinct order dates and forward-filled. This bounds
    each window partition by the number of days and matches an order to at most one version.
    """
    daily_orders = orders.select(
        "order_id", "user_id", to_day("created_at").alias("day"), "price_usd"
    )
    is_current = F.isnull("valid_to").cast("int").alias("is_current")
    versions = history.select(
        "user_id",
        F.col("valid_from").alias("day"),
        F.struct("valid_from", is_current, *BILLING_COLUMNS).alias("version"),
    )
    user_window = Window.partitionBy("user_id")
    as_of_window = user_window.orderBy("day", F.isnull("version"))
    effective_versions = (
        union_all([versions, daily_orders.select("user_id", "day").distinct()])
        .withColumn("held", F.last("version", ignorenulls=True).over(as_of_window))
        .withColumn("is_known", F.count("version").over(user_window) > 0)
        .where(F.isnull("version") & F.col("is_known"))
    )
    # A struct makes the join key null-safe, so undated orders still match their user's row.
    date_key = F.struct("day").alias("on_day")
    status = (
        F.when(F.isnull("is_known"), "unknown_user")
        .when(F.isnull("day"), "undated")
        .when(F.isnull("held"), "too_early")
        .otherwise("linked")
    )
    lookup = effective_versions.select("user_id", date_key, "held", "is_known")
    return (
        skew_join(
            daily_orders.select("*", date_key), lookup, ["user_id", "on_day"], "left"
        )
        .withColumns(
            {"status": status, "held": F.when(F.isnotnull("day"), F.col("held"))}
        )
        .withColumnRenamed("day", "order_date")
        .select("order_id", "user_id", "order_date", "price_usd", "status", "held.*")
    )


def _latest_first_ordering() -> list[Column]:
    return [F.desc_nulls_last("extracted_at"), *map(F.asc_nulls_last, USER_ATTRIBUTES)]


def quarantine_keyless_extracts(store: Store, extracts: DataFrame) -> None:
    """Write extracts with a null user id to ``keyless_user_extracts``."""
    store.table("keyless_user_extracts").replace(
        extracts.where(F.col("user_id").isNull())
    )


def upsert_dim_user(store: Store, extracts: DataFrame) -> DataFrame:
    """Upsert extracts into the customer dimension and return it with each account's ``outcome``.

    Only new and changed accounts are written, in a single commit. Nothing is deleted.
    """
    quarantine_keyless_extracts(store, extracts)
    table = store.table(DIM_USER)
    accounts = get_latest_accounts(extracts).select(*DIM_USER.columns)
    changes = table.merge(
        diff(store.read_or_empty(DIM_USER), accounts, table.key, deletes=False)
    )
    change_type = F.col(CHANGE_TYPE)
    outcome = F.when(change_type == INSERT, "inserted").when(
        change_type == UPDATE, "updated"
    )
    return (
        table.read()
        .join(changes.select("user_id", CHANGE_TYPE), "user_id", "left")
        .select(*DIM_USER.columns, outcome.otherwise("unchanged").alias("outcome"))
    )


def run_clean_user_extracts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest cleaned extract for each account and quarantine rows with no user id."""
    store = Store(spark, output_dir)
    extracts = Shop(spark, source_dir).table(USER_EXTRACTS)
    quarantine_keyless_extracts(store, extracts)
    return store.table("clean_user_extracts").replace(get_latest_accounts(extracts))


def run_upsert_dim_user(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert extracts into the customer dimension, seeding it from the cleaned users if missing."""
    shop = Shop(spark, source_dir)
    store = Store(spark, output_dir)
    read_or_create(store.table(DIM_USER), build_user_dimension(shop.users))
    return upsert_dim_user(store, shop.table(USER_EXTRACTS))


def run_load_user_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD2 account history so that address changes do not affect past sales."""
    shop = Shop(spark, source_dir)
    history = build_account_history(shop.users, shop.table(USER_EXTRACTS))
    return Store(spark, output_dir).table("dim_user_history").replace(history)


def run_link_orders_to_user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order to the customer version as of its date, preserving historical addresses."""
    shop = Shop(spark, source_dir)
    return join_orders_to_history(
        shop.orders, build_account_history(shop.users, shop.table(USER_EXTRACTS))
    )
