"""Product sales reports. Reports grouped by name combine products that share a name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import to_day, format_month, to_month_start
from starmart.functions.money import average, extended_price, total, sum_or_zero
from starmart.operators.frames import deduplicate_by_key
from starmart.sources.shop import Shop
from starmart.warehouse.daily_facts import build_order_lines


def aggregate_by_product_name(
    totals: DataFrame, products: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Roll up totals from ``product_id`` to ``product_name``, also grouping by ``group_cols``.

    Unknown products are dropped. Names are joined only after the large table is aggregated,
    which avoids skew from best sellers and keeps long names out of the large shuffle.
    """
    measures = [
        name for name in totals.columns if name not in ("product_id", *group_cols)
    ]
    return (
        totals.join(
            deduplicate_by_key(products, "product_id", "product_name"), "product_id"
        )
        .groupBy(*group_cols, "product_name")
        .agg(
            *[
                F.sum(name).cast(totals.schema[name].dataType).alias(name)
                for name in measures
            ]
        )
    )


def product_month_averages(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Average revenue (price times item count) and cost per order, by month and primary product."""
    amounts = {"avg_revenue": extended_price(), "avg_cogs": F.col("cogs_usd")}
    return (
        _average_by_primary_product(orders, products, "month", amounts)
        .select(
            format_month("period").alias("month_year"),
            F.quarter("period").alias("quarter"),
            "product_name",
            *amounts,
        )
        .orderBy("month_year", "product_name")
    )


def product_line_averages(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Average price and cost per order, by month and product line (the primary product's name)."""
    amounts = {"avg_revenue": F.col("price_usd"), "avg_cogs": F.col("cogs_usd")}
    return (
        _average_by_primary_product(orders, products, "month", amounts)
        .select(
            F.col("product_name").alias("product_line"),
            F.year("period").alias("order_year"),
            F.month("period").alias("order_month"),
            F.quarter("period").alias("order_quarter"),
            *amounts,
        )
        .orderBy("order_year", "order_month", "product_line")
    )


def product_quarter_averages(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Average price per order, by quarter and product line."""
    amounts = {"avg_revenue": F.col("price_usd")}
    return _average_by_primary_product(orders, products, "quarter", amounts).select(
        F.col("product_name").alias("product_line"),
        F.year("period").alias("order_year"),
        F.quarter("period").alias("order_quarter"),
        *amounts,
    )


def _average_by_primary_product(
    orders: DataFrame, products: DataFrame, period: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """Average each amount over all orders, by ``product_name`` and ``period`` start date."""
    totals = orders.groupBy(
        F.col("primary_product_id").alias("product_id"),
        F.trunc(to_day("created_at"), period).alias("period"),
    ).agg(
        F.count("*").alias("order_count"),
        *[total(amount).alias(name) for name, amount in amounts.items()],
    )
    averages = {name: average(F.col(name), F.col("order_count")) for name in amounts}
    return aggregate_by_product_name(totals, products, ["period"]).withColumns(averages)


def product_net_revenue(
    items: DataFrame, refunds: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute gross, returned and net revenue and the return rate per product and order month.

    A return is attributed to the month in which the item was ordered, regardless of refund date.
    """
    refund_flags = (
        refunds.select("order_item_id")
        .distinct()
        .withColumn("is_returned", F.lit(True))
    )
    order_lines = build_order_lines(
        items.join(refund_flags, "order_item_id", "left"), orders, keys_like=items
    )
    is_returned = F.col("is_returned").isNotNull()
    revenue = F.col("revenue_usd")
    return (
        order_lines.groupBy(to_month_start("date").alias("order_month"), "product_id")
        .agg(
            F.count("*").alias("units"),
            F.count_if(is_returned).alias("returned_units"),
            sum_or_zero(revenue).alias("gross_revenue"),
            sum_or_zero(F.when(is_returned, revenue)).alias("returned_revenue"),
            sum_or_zero(F.when(~is_returned, revenue)).alias("net_revenue"),
            (F.count_if(is_returned) / F.count("*")).alias("return_rate"),
        )
        .withColumn("order_month", format_month("order_month"))
    )


def run_product_month_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report order averages per primary product and month, using price times item count."""
    shop = Shop(spark, source_dir)
    return product_month_averages(shop.orders, shop.products)


def run_product_line_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the average order price and cost per product line and month."""
    shop = Shop(spark, source_dir)
    return product_line_averages(shop.orders, shop.products)


def run_product_quarter_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the average order price per product line and quarter."""
    shop = Shop(spark, source_dir)
    return product_quarter_averages(shop.orders, shop.products)


def run_product_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report revenue net of returns per product and order month."""
    shop = Shop(spark, source_dir)
    return product_net_revenue(shop.items, shop.refunds, shop.orders)
