"""Market basket analysis of products purchased in the same order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.pairs import count_co_occurrences
from starmart.sinks.scratch import Scratch
from starmart.sources.shop import Shop


def products_bought_together(items: DataFrame) -> DataFrame:
    """Compute order counts and lift for each pair of products that co-occur in an order.

    A lift above 1 means the pair co-occurs more often than expected under independence.
    """
    counts = Scratch("baskets").write(
        count_co_occurrences(items, "order_id", "product_id")
    )
    product_counts = counts.where(F.col("a") == F.col("b")).select("a", "groups")
    pair_counts = counts.where(F.col("a") < F.col("b")).toDF(
        "product_a", "product_b", "orders_both"
    )
    total_orders = items.where(F.col("product_id").isNotNull()).select(
        F.count_distinct("order_id")
    )
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = (
        F.col("orders_both").cast("double") * total_orders.scalar() / lift_denominator
    )
    return (
        pair_counts.join(product_counts.toDF("product_a", "orders_a"), "product_a")
        .join(product_counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_both",
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )


def run_products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products that are bought together and compute the lift of each pair."""
    return products_bought_together(Shop(spark, source_dir).items)
