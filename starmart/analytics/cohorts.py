"""Customer cohort analysis by month of first order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import format_month, to_month_start
from starmart.functions.money import total
from starmart.sources.shop import Shop


def customer_cohort_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue by cohort and months since first order.

    Orders are pre-aggregated to one row per user and month. This bounds each user's window
    partition by the number of months and avoids a distinct count of buyers.
    """
    user_months = (
        orders.dropna(subset=["user_id", "created_at"])
        .groupBy("user_id", to_month_start("created_at").alias("month"))
        .agg(F.count("*").alias("order_count"), total("price_usd").alias("revenue_usd"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    )
    cohort_metrics = user_months.groupBy("cohort", "month").agg(
        F.count("*").alias("buyers"),
        F.sum("order_count").alias("order_count"),
        total("revenue_usd").alias("revenue_usd"),
    )
    # Every member orders in the cohort's first month, so the max buyer count is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort"))
    return cohort_metrics.select(
        format_month("cohort").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "buyers",
        "order_count",
        "revenue_usd",
    )


def run_customer_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customer retention and revenue for each monthly first-order cohort."""
    return customer_cohort_revenue(Shop(spark, source_dir).orders)
