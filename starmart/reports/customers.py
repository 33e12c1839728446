"""Customer and regional sales reports. Locations and names are compared exactly as stored.

Orders are aggregated per user before joining to the users table to avoid skew: a reseller with a
large share of the orders contributes only a few rows to the join.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import to_day, in_month, get_month_bounds
from starmart.functions.money import extended_price, profit, total
from starmart.operators.frames import deduplicate_by_key
from starmart.reports.revenue import add_yearly_growth
from starmart.sources.shop import Shop

REGION_COLUMNS = ("billing_state", "billing_country")


def region_sales_profit(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return sales and profit per billing state and country, highest sales first.

    An order with a null cost counts towards sales but not towards profit.
    """
    user_totals = orders.groupBy("user_id").agg(
        total("price_usd").alias("sales"), total(profit()).alias("profit")
    )
    return (
        _join_users(user_totals, users, *REGION_COLUMNS)
        .groupBy(*REGION_COLUMNS)
        .agg(total("sales").alias("total_sales"), total("profit").alias("total_profit"))
        .orderBy(F.desc("total_sales"), *REGION_COLUMNS)
    )


def region_yearly_growth(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return yearly revenue and year-over-year growth per billing state and country."""
    user_revenue = (
        orders.where(F.col("created_at").isNotNull())
        .groupBy("user_id", F.year("created_at").alias("year"))
        .agg(total("price_usd").alias("revenue"))
    )
    region_revenue = (
        _join_users(user_revenue, users, *REGION_COLUMNS)
        .groupBy(*REGION_COLUMNS, "year")
        .agg(total("revenue").alias("total_revenue"))
    )
    return add_yearly_growth(region_revenue, within=REGION_COLUMNS)


def top_spenders_named(orders: DataFrame, users: DataFrame, top: int) -> DataFrame:
    """Return the top yearly spend totals (price times item count) of known users, with names."""
    yearly_spend = orders.groupBy("user_id", F.year("created_at").alias("year")).agg(
        total(extended_price()).alias("total_spent")
    )
    return (
        _join_users(yearly_spend, users, "first_name", "last_name")
        .select("user_id", "first_name", "last_name", "year", "total_spent")
        .orderBy(F.desc("total_spent"), "user_id", "year")
        .limit(top)
    )


def top_spender_years(orders: DataFrame, top: int) -> DataFrame:
    """Return the top yearly spend totals (order price) by user id, including unknown users."""
    return (
        orders.groupBy("user_id", F.year("created_at").alias("order_year"))
        .agg(total("price_usd").alias("total_spent"))
        .orderBy(F.desc("total_spent"), "user_id", "order_year")
        .limit(top)
    )


def daily_purchases(orders: DataFrame, users: DataFrame, month: str) -> DataFrame:
    """Count orders from known users per day in the given month."""
    return _count_daily_purchases(orders, users, month)


def daily_city_purchases(orders: DataFrame, users: DataFrame, month: str) -> DataFrame:
    """Count orders per day and billing city in the given month, excluding null cities."""
    users_with_city = users.where(F.col("billing_city").isNotNull())
    return _count_daily_purchases(orders, users_with_city, month, "billing_city")


def buyer_cities(orders: DataFrame, users: DataFrame, month: str) -> DataFrame:
    """Return the distinct billing cities, including null, of users who ordered in a month.

    The period ends at 00:00 (inclusive) on the last day of the month.
    """
    month_start, next_month_start = get_month_bounds(month)
    in_period = F.col("created_at").between(
        month_start, next_month_start - timedelta(days=1)
    )
    buyers = orders.where(in_period).select("user_id").distinct()
    return _join_users(buyers, users, "billing_city").select("billing_city").distinct()


def _join_users(df: DataFrame, users: DataFrame, *columns: str) -> DataFrame:
    return df.join(deduplicate_by_key(users, "user_id", *columns), "user_id")


def _count_daily_purchases(
    orders: DataFrame, users: DataFrame, month: str, *group_by: str
) -> DataFrame:
    daily_user_counts = (
        orders.where(in_month("created_at", month))
        .groupBy("user_id", to_day("created_at").alias("purchase_date"))
        .count()
    )
    return (
        _join_users(daily_user_counts, users, *group_by)
        .groupBy("purchase_date", *group_by)
        .agg(F.sum("count").alias("purchase_count"))
        .orderBy("purchase_date", *group_by)
    )


def run_region_sales_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales and profit per billing state and country."""
    shop = Shop(spark, source_dir)
    return region_sales_profit(shop.orders, shop.users)


def run_region_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the year-over-year revenue growth of each billing state and country."""
    shop = Shop(spark, source_dir)
    return region_yearly_growth(shop.orders, shop.users)


def run_top_spenders_named(
    spark: SparkSession, source_dir: str, *, top: int = 5
) -> DataFrame:
    """Report the top customers by yearly spend (price times item count), with their names."""
    shop = Shop(spark, source_dir)
    return top_spenders_named(shop.orders, shop.users, top)


def run_top_spender_years(
    spark: SparkSession, source_dir: str, *, top: int = 5
) -> DataFrame:
    """Report the top user ids by yearly spend (order price)."""
    return top_spender_years(Shop(spark, source_dir).orders, top)


def run_daily_purchases(
    spark: SparkSession, source_dir: str, *, month: str = "2021-03"
) -> DataFrame:
    """Count the purchases of known users on each day of a month."""
    shop = Shop(spark, source_dir)
    return daily_purchases(shop.orders, shop.users, month)


def run_daily_city_purchases(
    spark: SparkSession, source_dir: str, *, month: str = "2021-03"
) -> DataFrame:
    """Count the purchases per day and billing city in a month."""
    shop = Shop(spark, source_dir)
    return daily_city_purchases(shop.orders, shop.users, month)


def run_buyer_cities(
    spark: SparkSession, source_dir: str, *, month: str = "2024-03"
) -> DataFrame:
    """List the billing cities with orders in a month, up to 00:00 on its last day."""
    shop = Shop(spark, source_dir)
    return buyer_cities(shop.orders, shop.users, month)
