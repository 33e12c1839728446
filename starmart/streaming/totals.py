"""Running totals of sales and returns, updated as orders, items and refunds arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import format_month, to_month_start
from starmart.functions.money import profit, total
from starmart.operators.frames import deduplicate_by_key
from starmart.operators.keys import filter_by_keys
from starmart.schemas import COUNTRY_REVENUE, ITEMS, ORDERS, PRODUCT_RETURNS, REFUNDS
from starmart.sinks.scratch import cached
from starmart.sinks.tables import WriteLabel, Store
from starmart.sources.shop import Shop
from starmart.streaming.runner import (
    increment_totals_idempotently,
    read_table_stream,
    first_arrivals,
    process_stream,
)


def country_revenue(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate order count, sales and profit for known users by month and billing country.

    Orders are pre-aggregated by user before the join. A streaming plan cannot chain these
    aggregations, so the stream applies this per micro-batch and keeps running totals in the table.
    """
    user_totals = orders.groupBy(
        "user_id", to_month_start("created_at").alias("month_year")
    ).agg(
        F.count("*").alias("orders"),
        total("price_usd").alias("sales"),
        total(profit()).alias("profit"),
    )
    return (
        user_totals.join(
            deduplicate_by_key(users, "user_id", "billing_country"), "user_id"
        )
        .groupBy("month_year", "billing_country")
        .agg(
            F.sum("orders").alias("order_count"),
            total("sales").alias("total_sales"),
            total("profit").alias("total_profit"),
        )
        .withColumn("month_year", format_month("month_year"))
    )


def match_refunds_to_items(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Join items to deduplicated refunds. Stream-stream joins buffer unmatched rows in state."""
    refunded_item_ids = first_arrivals(
        refunds.select("order_item_id").dropna(), "order_item_id"
    )
    return items.select("order_item_id", "product_id", "price_usd").join(
        refunded_item_ids, "order_item_id"
    )


def product_returns(returned_items: DataFrame) -> DataFrame:
    """Aggregate returned units and revenue by product."""
    return returned_items.groupBy("product_id").agg(
        F.count("*").alias("returned_units"),
        total("price_usd").alias("returned_revenue"),
    )


def run_stream_region_revenue(
    spark: SparkSession,
    inbox_dir: str,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update monthly sales and profit per billing country as orders arrive."""
    store = Store(spark, output_dir)
    users = Shop(spark, source_dir).users
    table = store.table(COUNTRY_REVENUE)

    def write_batch(orders: DataFrame, label: WriteLabel) -> None:
        with cached(orders):
            increment_totals_idempotently(
                table,
                country_revenue(orders, filter_by_keys(orders, users, "user_id")),
                label,
            )

    orders_stream = read_table_stream(spark, inbox_dir, ORDERS, files_per_batch)
    process_stream(
        orders_stream, store, COUNTRY_REVENUE.name, write_batch, interval=interval
    )
    return store.read_or_empty(COUNTRY_REVENUE)


def run_stream_product_returns(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update returned units and revenue per product as items and refunds arrive."""
    store = Store(spark, output_dir)
    table = store.table(PRODUCT_RETURNS)
    items = read_table_stream(spark, inbox_dir, ITEMS, files_per_batch)
    refunds = read_table_stream(spark, inbox_dir, REFUNDS, files_per_batch)
    process_stream(
        match_refunds_to_items(items, refunds),
        store,
        PRODUCT_RETURNS.name,
        lambda returned_items, label: increment_totals_idempotently(
            table, product_returns(returned_items), label
        ),
        interval=interval,
    )
    return store.read_or_empty(PRODUCT_RETURNS)
