"""Monthly and yearly revenue reports.

Reports based on the date dimension exclude undated orders. The others group them under a null
period, so that their totals cover all orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import (
    calendar_attributes,
    to_day,
    format_month,
    to_month_start,
)
from starmart.functions.money import average, extended_price, percentage, total
from starmart.schemas import MONEY_TOTAL
from starmart.sources.shop import Shop


def aggregate_revenue_by_calendar(
    orders: DataFrame, group_cols: Sequence[str], dim_date: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``total_revenue`` by date dimension attributes.

    Orders are pre-aggregated by day. Dates missing from ``dim_date`` are dropped. If it is
    omitted, the attributes are derived inline, which avoids a second scan of the orders.
    """
    daily_revenue = (
        orders.where(F.col("created_at").isNotNull())
        .groupBy(to_day("created_at").alias("date"))
        .agg(total("price_usd").alias("revenue"))
    )
    if dim_date is None:
        enriched = daily_revenue.withColumns(calendar_attributes("date"))
    else:
        enriched = daily_revenue.join(dim_date, "date")
    return enriched.groupBy(*group_cols).agg(total("revenue").alias("total_revenue"))


def add_yearly_growth(
    yearly_revenue: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add year-over-year growth in ``total_revenue``, relative to the previous available year.

    The input has one row per year, so the window stays small even without ``within`` to
    partition it.
    """
    previous_revenue = F.col("previous_year_revenue")
    change = (F.col("total_revenue") - previous_revenue).cast(MONEY_TOTAL)
    year_window = Window.partitionBy(*within).orderBy("year")
    lagged = yearly_revenue.withColumn(
        "previous_year_revenue", F.lag("total_revenue").over(year_window)
    )
    return lagged.withColumns(
        {
            "yoy_change": change,
            "yoy_percentage_change": percentage(change, previous_revenue),
        }
    )


def monthly_revenue(orders: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """Sum revenue per year and month of the date dimension, in chronological order."""
    return aggregate_revenue_by_calendar(orders, ["year", "month"], dim_date).orderBy(
        "year", "month"
    )


def yearly_revenue_growth(
    orders: DataFrame, dim_date: DataFrame | None = None
) -> DataFrame:
    """Sum revenue per year of the date dimension and add year-over-year growth."""
    return add_yearly_growth(aggregate_revenue_by_calendar(orders, ["year"], dim_date))


def yearly_revenue_change(orders: DataFrame) -> DataFrame:
    """Return yearly revenue and its change from the previous row; the null year sorts first."""
    yearly_revenue = orders.groupBy(F.year("created_at").alias("year")).agg(
        total("price_usd").alias("total_revenue")
    )
    change = F.col("yoy_change").alias("revenue_change")
    return add_yearly_growth(yearly_revenue).select("year", "total_revenue", change)


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Sum sales per month (YYYY-MM)."""
    return _aggregate_by_month_label(orders, total("price_usd").alias("total_sales"))


def monthly_average_revenue(orders: DataFrame) -> DataFrame:
    """Average price times item count over all orders in each month (YYYY-MM)."""
    return _aggregate_by_month_label(
        orders, _average_per_order(extended_price()).alias("avg_revenue")
    )


def order_month_revenue(orders: DataFrame) -> DataFrame:
    """Sum revenue per order year and month."""
    return _aggregate_by_year_month(orders, total("price_usd").alias("total_revenue"))


def monthly_order_averages(orders: DataFrame) -> DataFrame:
    """Average price and cost over all orders in each order year and month."""
    return _aggregate_by_year_month(
        orders,
        _average_per_order(F.col("price_usd")).alias("avg_revenue"),
        _average_per_order(F.col("cogs_usd")).alias("avg_cogs"),
    )


def _average_per_order(amount: Column) -> Column:
    return average(total(amount), F.count("*"))


def _aggregate_by_month_label(orders: DataFrame, *measures: Column) -> DataFrame:
    monthly = orders.groupBy(to_month_start("created_at").alias("month_year")).agg(
        *measures
    )
    return monthly.withColumn("month_year", format_month("month_year")).orderBy(
        "month_year"
    )


def _aggregate_by_year_month(orders: DataFrame, *measures: Column) -> DataFrame:
    grouped = orders.groupBy(
        F.year("created_at").alias("order_year"),
        F.month("created_at").alias("order_month"),
    )
    return grouped.agg(*measures).orderBy("order_year", "order_month")


def run_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report revenue per calendar month."""
    return monthly_revenue(Shop(spark, source_dir).orders)


def run_yearly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each year's revenue with its absolute and percentage growth."""
    return yearly_revenue_growth(Shop(spark, source_dir).orders)


def run_yearly_revenue_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each year's revenue and its change, treating undated orders as the earliest year."""
    return yearly_revenue_change(Shop(spark, source_dir).orders)


def run_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales per month (YYYY-MM)."""
    return monthly_sales(Shop(spark, source_dir).orders)


def run_monthly_average_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each month's average order value (price times item count)."""
    return monthly_average_revenue(Shop(spark, source_dir).orders)


def run_order_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report revenue per order month, with a row for undated orders."""
    return order_month_revenue(Shop(spark, source_dir).orders)


def run_monthly_order_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each month's average order price and cost."""
    return monthly_order_averages(Shop(spark, source_dir).orders)
