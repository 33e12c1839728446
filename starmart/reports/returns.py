"""Reports on returns and refunds by product and date.

The reports read one of three inputs: the raw refunds, the refunds matched to a purchase
(``fact_refunded_items``), or the item-based returns fact (``fact_returned_items``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import to_day, in_month, weekday_name
from starmart.functions.money import total
from starmart.operators.keys import filter_by_keys
from starmart.reports.products import aggregate_by_product_name
from starmart.sources.shop import Shop
from starmart.warehouse.daily_facts import get_first_refunds, build_order_lines
from starmart.warehouse.item_facts import (
    refunded_items,
    returned_items,
    validate_refunds,
)


def count_daily_refunds(refunds: DataFrame) -> DataFrame:
    """Count distinct refunds per ``return_date`` (including null) as ``number_of_returns``."""
    return refunds.groupBy(to_day("created_at").alias("return_date")).agg(
        F.count_distinct("order_item_refund_id").alias("number_of_returns")
    )


def top_refund_days(refunds: DataFrame, top: int) -> DataFrame:
    """Return the days with the most refunds, breaking ties by earliest date."""
    return (
        count_daily_refunds(refunds)
        .orderBy(F.desc("number_of_returns"), "return_date")
        .limit(top)
    )


def refunds_by_weekday(refunds: DataFrame, month: str) -> DataFrame:
    """Count a month's refunds per day of the week, ordered Sunday to Saturday."""
    daily_counts = count_daily_refunds(refunds.where(in_month("created_at", month)))
    return _aggregate_by_weekday(
        daily_counts, "number_of_returns", F.dayofweek("return_date")
    )


def returned_units_by_weekday(fact: DataFrame, month: str) -> DataFrame:
    """Sum a month's units in either item-level returns fact by weekday, Monday to Sunday."""
    returns = fact.where(in_month("return_date", month)).select(
        to_day("return_date").alias("return_date"),
        F.col("items_returned").alias("total_returns"),
    )
    return _aggregate_by_weekday(returns, "total_returns", F.weekday("return_date"))


def _aggregate_by_weekday(
    returns: DataFrame, measure: str, weekday_index: Column
) -> DataFrame:
    return (
        returns.groupBy(weekday_index.alias("place"))
        .agg(
            weekday_name(F.min("return_date")).alias("day_of_week"),
            F.sum(measure).alias(measure),
        )
        .orderBy("place")
        .drop("place")
    )


def top_returned_products(
    returned: DataFrame, products: DataFrame, top: int
) -> DataFrame:
    """Return the top product names by units in the item-based returns fact, with lost revenue."""
    return _get_top_products(
        returned, products, top, total("price_usd").alias("lost_revenue")
    )


def get_top_refunded_products(
    refunded: DataFrame, products: DataFrame, month: str, top: int
) -> DataFrame:
    """Return the product names with the most refunded units in a month."""
    return _get_top_products(
        refunded.where(in_month("return_date", month)), products, top
    )


def _get_top_products(
    fact: DataFrame, products: DataFrame, top: int, *measures: Column
) -> DataFrame:
    units = F.sum("items_returned").alias("total_items_returned")
    totals_by_name = aggregate_by_product_name(
        fact.groupBy("product_id").agg(units, *measures), products
    )
    return totals_by_name.orderBy(F.desc("total_items_returned"), "product_name").limit(
        top
    )


def return_delays(items: DataFrame, refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize the days between order and first refund for each product's returned items.

    Returns that are undated, or dated before their order, count as ``untimed_units`` and are
    excluded from the delay metrics.
    """
    returned = items.join(get_first_refunds(refunds), "order_item_id")
    elapsed_days = F.datediff("return_date", "date")
    delay_days = F.when(elapsed_days >= 0, elapsed_days)
    return (
        build_order_lines(returned, orders, keys_like=items)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("returned_units"),
            F.count_if(delay_days <= 7).alias("within_7_days"),
            F.count_if(delay_days <= 30).alias("within_30_days"),
            F.count_if(delay_days.isNull()).alias("untimed_units"),
            F.avg(delay_days).alias("average_days"),
        )
    )


def _get_refunded_items_in_month(shop: Shop, month: str) -> DataFrame:
    refunds = shop.refunds.where(in_month("created_at", month))
    items, orders = (
        filter_by_keys(refunds, df, "order_id") for df in (shop.items, shop.orders)
    )
    return refunded_items(validate_refunds(refunds, items, orders))


def run_top_refund_days(
    spark: SparkSession, source_dir: str, *, top: int = 2
) -> DataFrame:
    """Find the days with the most refunds."""
    return top_refund_days(Shop(spark, source_dir).refunds, top)


def run_refunds_by_weekday(
    spark: SparkSession, source_dir: str, *, month: str = "2021-03"
) -> DataFrame:
    """Count a month's refunds per day of the week."""
    return refunds_by_weekday(Shop(spark, source_dir).refunds, month)


def run_returned_items_by_weekday(
    spark: SparkSession, source_dir: str, *, month: str = "2022-06"
) -> DataFrame:
    """Count a month's units in the item-based returns fact per day of the week."""
    return returned_units_by_weekday(
        returned_items(Shop(spark, source_dir).items), month
    )


def run_refunded_units_by_weekday(
    spark: SparkSession, source_dir: str, *, month: str = "2024-06"
) -> DataFrame:
    """Sum a month's refunded units per day of the week, for refunds matched to a purchase."""
    return returned_units_by_weekday(
        _get_refunded_items_in_month(Shop(spark, source_dir), month), month
    )


def run_top_returned_products(
    spark: SparkSession, source_dir: str, *, top: int = 2
) -> DataFrame:
    """Find the products with the most units in the item-based returns fact."""
    shop = Shop(spark, source_dir)
    return top_returned_products(returned_items(shop.items), shop.products, top)


def run_top_refunded_products_in_month(
    spark: SparkSession, source_dir: str, *, month: str = "2024-06", top: int = 2
) -> DataFrame:
    """Find the products with the most refunded units in a month."""
    shop = Shop(spark, source_dir)
    return get_top_refunded_products(
        _get_refunded_items_in_month(shop, month), shop.products, month, top
    )


def run_return_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report days to return per product, which shows how long recent sales remain provisional."""
    shop = Shop(spark, source_dir)
    return return_delays(shop.items, shop.refunds, shop.orders)
