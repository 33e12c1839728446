"""Datasets for the revenue, campaign and returns dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import to_day
from starmart.functions.money import total, sum_or_zero
from starmart.quality.repairs import link_orders
from starmart.reports.marketing import aggregate_orders_by_session
from starmart.schemas import MONEY_TOTAL
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop
from starmart.warehouse.daily_facts import get_returned_lines


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Return ``order_count`` and ``revenue_usd`` for every ``date`` from first to last order.

    Gaps are filled by exploding each order date into the days up to the next one, so orders are
    scanned once. The window runs over one row per day, regardless of order volume.
    """
    daily_totals = (
        orders.where(F.col("created_at").isNotNull())
        .groupBy(to_day("created_at").alias("active_day"))
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("price_usd").alias("revenue_usd"),
        )
    )
    gap = F.datediff(
        F.lead("active_day").over(Window.orderBy("active_day")), "active_day"
    )
    all_days = daily_totals.withColumn(
        "idle_days", F.coalesce(gap - 1, F.lit(0))
    ).withColumn("offset", F.explode(F.sequence(F.lit(0), "idle_days")))
    return all_days.select(
        F.date_add("active_day", "offset").alias("date"),
        *[
            F.when(F.col("offset") == 0, F.col(measure)).otherwise(0).alias(measure)
            for measure in ("order_count", "revenue_usd")
        ],
    )


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with rolling seven-day and year-to-date totals."""
    windows = {
        "revenue_7_days": Window.orderBy("date").rowsBetween(-6, 0),
        "revenue_year_to_date": Window.partitionBy(F.year("date")).orderBy("date"),
    }
    running_totals = {
        name: F.sum("revenue_usd").over(window).cast(MONEY_TOTAL)
        for name, window in windows.items()
    }
    return daily_revenue(orders).withColumns(running_totals).orderBy("date")


def campaign_device_performance(
    sessions: DataFrame, linked_orders: DataFrame
) -> DataFrame:
    """Aggregate sessions, orders and revenue for each campaign and device type with a session."""
    return (
        sessions.join(
            aggregate_orders_by_session(linked_orders), "website_session_id", "left"
        )
        .groupBy("utm_campaign", "device_type")
        .agg(
            F.count("*").alias("session_count"),
            F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_count"),
            sum_or_zero("revenue_usd").alias("revenue_usd"),
        )
    )


def return_patterns(returns: DataFrame) -> DataFrame:
    """Sum units and revenue per product and user from returned lines or ``fact_returns``."""
    return returns.groupBy("product_id", "user_id").agg(
        F.sum("units").alias("returned_units"),
        total("revenue_usd").alias("returned_revenue"),
    )


def run_revenue_trend_dashboard(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the revenue trend dashboard table."""
    trend = revenue_trend(Shop(spark, source_dir).orders)
    return (
        Store(spark, output_dir).table("revenue_trend").replace(trend).orderBy("date")
    )


def run_campaign_device_dashboard(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the campaign and device performance dashboard table."""
    shop = Shop(spark, source_dir)
    metrics = campaign_device_performance(
        shop.sessions, link_orders(shop.orders, shop.sessions)
    )
    return (
        Store(spark, output_dir).table("campaign_device_performance").replace(metrics)
    )


def run_return_patterns_dashboard(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard table of returns by product and user."""
    shop = Shop(spark, source_dir)
    patterns = return_patterns(
        get_returned_lines(shop.items, shop.refunds, shop.orders)
    )
    return Store(spark, output_dir).table("return_patterns").replace(patterns)
