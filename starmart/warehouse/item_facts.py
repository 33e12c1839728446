"""Fact tables at order and item grain: purchases, refunds and item-based returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import to_day
from starmart.functions.money import total
from starmart.operators.joins import skew_join
from starmart.schemas import (
    FACT_PURCHASED_ITEMS,
    FACT_REFUNDED_ITEMS,
    FACT_RETURNED_ITEMS,
    PURCHASE_KEY,
)
from starmart.sinks.loads import append_with_surrogate_ids, make_primary_key_check
from starmart.sinks.scratch import Scratch, cached
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop


def validate_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``order_date`` and a rejection reason, ``problem``, which is null for valid items."""
    order_dates = orders.select(
        "order_id",
        F.col("created_at").alias("order_date"),
        F.lit(True).alias("has_order"),
    )
    reject_reason = F.when(F.col("has_order").isNull(), "no_order").when(
        F.col("product_id").isNull(), "no_product"
    )
    joined = skew_join(items, order_dates, "order_id", "left")
    return joined.select(*items.columns, "order_date", reject_reason.alias("problem"))


def aggregate_purchased_items(validated_items: DataFrame) -> DataFrame:
    """Aggregate valid items by order and product."""
    return (
        validated_items.where(F.col("problem").isNull())
        .groupBy(*PURCHASE_KEY, "order_date")
        .agg(
            total("price_usd").alias("price_usd"),
            F.count("*").alias("items_purchased"),
            total("cogs_usd").alias("cogs_usd"),
        )
        .select(*FACT_PURCHASED_ITEMS.columns)
    )


def validate_refunds(
    refunds: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Deduplicate refunds and set ``was_purchased`` if the order exists and has the product."""
    purchases = (
        skew_join(
            items.select(*PURCHASE_KEY),
            orders.select("order_id"),
            "order_id",
            "left_semi",
        )
        .distinct()
        .withColumn("was_purchased", F.lit(True))
    )
    joined = skew_join(refunds, purchases, PURCHASE_KEY, "left").distinct()
    was_purchased = F.col("was_purchased").isNotNull()
    return joined.select(*refunds.columns, was_purchased.alias("was_purchased"))


def refunded_items(validated_refunds: DataFrame) -> DataFrame:
    """Return refunds that match a purchase as ``fact_refunded_items`` rows without surrogate ids."""
    return validated_refunds.where("was_purchased").select(
        "order_item_refund_id",
        *PURCHASE_KEY,
        "items_returned",
        F.col("created_at").alias("return_date"),
        "return_reason",
    )


def returned_items(items: DataFrame) -> DataFrame:
    """Build the item-based returns fact: one returned unit per item, on its creation date.

    This ignores refunds, so it measures potential rather than actual returns. Actual returns
    are in ``fact_returns`` and ``fact_refunded_items``.
    """
    returns = items.withColumns(
        {"items_returned": F.lit(1), "return_date": to_day("created_at")}
    )
    return returns.select(*FACT_RETURNED_ITEMS.columns)


def run_load_fact_purchased_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the purchase fact, rejecting items without an order or a product.

    Rejects go to ``rejected_items``; ``purchase_load_audit`` counts the items that have an order.
    """
    shop = Shop(spark, source_dir)
    store = Store(spark, output_dir)
    table = store.table(FACT_PURCHASED_ITEMS)
    reject_reason = F.col("problem")
    with cached(validate_items(shop.items, shop.orders)) as validated:
        audit = validated.agg(
            F.count("*").alias("items_read"),
            F.count_if(~reject_reason.eqNullSafe("no_order")).alias("matched_items"),
            F.count(reject_reason).alias("rejected_items"),
        )
        store.table("purchase_load_audit").replace(audit)
        store.table("rejected_items").replace(
            validated.where(reject_reason.isNotNull())
        )
        return table.replace(
            aggregate_purchased_items(validated), check=make_primary_key_check(table)
        )


def run_load_fact_refunded_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new refunds that match a purchase; write unmatched ones to ``rejected_refunds``."""
    shop = Shop(spark, source_dir)
    store = Store(spark, output_dir)
    table = store.table(FACT_REFUNDED_ITEMS)
    with Scratch("screened-refunds") as scratch:
        validated = scratch.write(
            validate_refunds(shop.refunds, shop.items, shop.orders)
        )
        rejected = validated.where(~F.col("was_purchased")).drop("was_purchased")
        store.table("rejected_refunds").replace(rejected)
        append_with_surrogate_ids(
            table, refunded_items(validated), "order_item_refund_id"
        )
    return table.read()


def run_reload_fact_returned_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully reload the item-based returns fact from all items."""
    fact = returned_items(Shop(spark, source_dir).items)
    return Store(spark, output_dir).table(FACT_RETURNED_ITEMS).replace(fact)
