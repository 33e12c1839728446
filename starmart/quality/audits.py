"""Read-only audits of the source tables, run before a repair or a load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import total
from starmart.operators.frames import (
    get_first_distinct_rows,
    count_table_rows,
    combine_single_rows,
)
from starmart.operators.keys import count_key_references
from starmart.schemas import PAGEVIEWS, SOURCE_TABLES, get_source_table_spec
from starmart.sources.shop import Shop


def orphan_session_ids(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the distinct session ids referenced by pageviews but missing from sessions.

    As with SQL's ``NOT IN``, a null id is returned only if the sessions table is empty.
    """
    session_key = "website_session_id"
    references = count_key_references(
        pageviews.select(session_key), sessions.select(session_key)
    )
    is_reportable = F.col(session_key).isNotNull() | ~sessions.exists()
    return references.where(~F.col("has_parent") & is_reportable).select(session_key)


def sessionless_buyers(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the distinct user ids with orders but no sessions. Guests appear as one null id."""
    references = count_key_references(
        orders.select("user_id"), sessions.select("user_id")
    )
    return references.where(~F.col("has_parent")).select("user_id")


def audit_order_links(
    orders: DataFrame, sessions: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row of referential integrity counts for orders to sessions and items to orders.

    ``unlinked_order_rows`` is the row count of a left join from orders with a null session id to
    sessions on ``user_id``. It is computed from per-user counts to avoid running that join.
    """
    order_counts = orders.groupBy("user_id").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("website_session_id").isNull()).alias("unlinked"),
    )
    session_counts = sessions.groupBy("user_id").agg(F.count("*").alias("sessions"))
    session_metrics = order_counts.join(session_counts, "user_id", "left").agg(
        _sum_counts(
            F.when(F.col("sessions").isNull(), F.col("orders")), "sessionless_orders"
        ),
        _sum_counts(F.col("unlinked"), "unlinked_orders"),
        _sum_counts(
            F.col("unlinked") * F.coalesce("sessions", F.lit(1)), "unlinked_order_rows"
        ),
    )
    item_metrics = count_key_references(
        items.select("order_id"), orders.select("order_id")
    ).agg(
        _sum_counts(F.when(F.col("has_parent"), F.col("child_rows")), "matched_items")
    )
    return combine_single_rows(session_metrics, item_metrics)


def _sum_counts(counts: Column, name: str) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0)).alias(name)


def probe_pageview_order_join(
    pageviews: DataFrame, orders: DataFrame, limit: int
) -> DataFrame:
    """Return the first rows of a left join from pageviews to orders, with both session ids.

    Every pageview produces at least one row, so only the first ``limit`` pageviews are joined.
    """
    session_id = F.col("website_session_id")
    views = pageviews.select(
        "website_pageview_id", session_id.alias("pageview_session_id")
    )
    first_views = get_first_distinct_rows(views, "website_pageview_id", limit)
    join_condition = F.col("pageview_session_id") == F.col("order_session_id")
    # The output needs at most the first ``limit`` matches, even with a skewed session key.
    matches = (
        orders.select("order_id", session_id.alias("order_session_id"))
        .join(first_views, join_condition)
        .select("website_pageview_id", "order_id", "order_session_id")
        .orderBy("website_pageview_id", "order_id")
        .limit(limit)
    )
    return (
        first_views.join(matches, "website_pageview_id", "left")
        .select(
            "website_pageview_id", "order_id", "pageview_session_id", "order_session_id"
        )
        .orderBy("website_pageview_id", "order_id")
        .limit(limit)
    )


def time_bounds(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the order timestamp range and the date range of the item-based returns fact."""
    earliest = F.min("created_at")
    latest = F.max("created_at")
    return combine_single_rows(
        orders.agg(earliest.alias("earliest_order"), latest.alias("latest_order")),
        items.agg(
            earliest.cast("date").alias("earliest_return"),
            latest.cast("date").alias("latest_return"),
        ),
    )


def reconcile_orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the orders that are missing, have no items, or do not match their item totals."""
    order_totals = orders.select(
        "order_id",
        F.lit(True).alias("has_order"),
        F.col("price_usd").alias("order_price"),
        F.col("cogs_usd").alias("order_cogs"),
        "items_purchased",
    )
    item_totals = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            total("price_usd").alias("item_price"),
            total("cogs_usd").alias("item_cogs"),
            F.count("*").alias("item_count"),
        )
    )
    totals_match = (
        F.col("order_price").eqNullSafe(F.col("item_price"))
        & F.col("order_cogs").eqNullSafe(F.col("item_cogs"))
        & F.col("items_purchased").eqNullSafe(F.col("item_count"))
    )
    problem = (
        F.when(F.col("has_order").isNull(), "no_order")
        .when(F.col("item_count").isNull(), "no_items")
        .when(~totals_match, "mismatch")
    )
    return (
        order_totals.join(item_totals, "order_id", "full")
        .where(problem.isNotNull())
        .select(
            "order_id",
            problem.alias("problem"),
            "order_price",
            "item_price",
            "order_cogs",
            "item_cogs",
            "items_purchased",
            F.coalesce("item_count", F.lit(0)).alias("item_count"),
        )
    )


def run_orphan_session_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the session ids referenced by pageviews but missing from the sessions table."""
    shop = Shop(spark, source_dir)
    return orphan_session_ids(shop.pageviews, shop.sessions)


def run_sessionless_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the buyers with no sessions, whose orders cannot be backfilled with a session id."""
    shop = Shop(spark, source_dir)
    return sessionless_buyers(shop.orders, shop.sessions)


def run_order_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit referential integrity from orders to sessions and from items to orders."""
    shop = Shop(spark, source_dir)
    return audit_order_links(shop.orders, shop.sessions, shop.items)


def run_probe_pageview_order_join(
    spark: SparkSession, source_dir: str, *, limit: int = 10
) -> DataFrame:
    """Preview the first rows of the join from pageviews to orders, as a spot check."""
    shop = Shop(spark, source_dir)
    return probe_pageview_order_join(shop.pageviews, shop.orders, limit)


def run_preview_table(
    spark: SparkSession,
    source_dir: str,
    *,
    table: str = "shop_orders",
    columns: Sequence[str] = (),
    limit: int = 10,
) -> DataFrame:
    """Preview a source table's first rows by id, with the id and ``columns`` (default: all)."""
    spec = get_source_table_spec(table)
    (key,) = spec.key
    value_columns = [name for name in columns or spec.columns if name != key]
    return get_first_distinct_rows(
        Shop(spark, source_dir).table(spec).select(key, *value_columns), key, limit
    )


def run_preview_pageviews(
    spark: SparkSession, source_dir: str, *, limit: int = 10
) -> DataFrame:
    """Preview the URL, timestamp and session id of the first pageviews."""
    columns = ["pageview_url", "created_at", "website_session_id"]
    return run_preview_table(
        spark, source_dir, table=PAGEVIEWS.name, columns=columns, limit=limit
    )


def run_source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows of every source table, including duplicates."""
    shop = Shop(spark, source_dir)
    return count_table_rows({spec.name: shop.table(spec) for spec in SOURCE_TABLES})


def run_time_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the time ranges of orders and returns, to help choose a reporting month."""
    shop = Shop(spark, source_dir)
    return time_bounds(shop.orders, shop.items)


def run_distinct_refund_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the distinct refund timestamps in ascending order."""
    return (
        Shop(spark, source_dir)
        .refunds.select("created_at")
        .distinct()
        .orderBy("created_at")
    )


def run_reconcile_orders_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders that do not match their item totals, and items whose order is missing."""
    shop = Shop(spark, source_dir)
    return reconcile_orders_with_items(shop.orders, shop.items)
