"""First-touch and last-touch attribution of orders to marketing campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import total
from starmart.operators.timeline import find_first_and_last_in_range
from starmart.sources.shop import Shop


def campaign_touch_attribution(
    orders: DataFrame, sessions: DataFrame, lookback_days: int
) -> DataFrame:
    """Aggregate orders and revenue per campaign for the ``first_touch`` and ``last_touch`` models.

    An order's touchpoints are the buyer's sessions that started at most ``lookback_days`` before
    it, ordered by timestamp and then id. Orders with no touchpoint are not attributed.
    """
    purchases = (
        orders.groupBy("user_id", F.col("created_at").alias("ordered_at"))
        .agg(F.count("*").alias("order_count"), total("price_usd").alias("revenue_usd"))
        .withColumn(
            "opens_at", F.col("ordered_at") - F.make_dt_interval(F.lit(lookback_days))
        )
    )
    touchpoints = find_first_and_last_in_range(
        purchases,
        sessions,
        by="user_id",
        bounds=("opens_at", "ordered_at"),
        event_order=["created_at", "website_session_id", "utm_campaign"],
    )
    model = F.concat("edge", F.lit("_touch")).alias("model")
    return touchpoints.groupBy(
        model, F.col("event.utm_campaign").alias("utm_campaign")
    ).agg(
        F.sum("order_count").alias("order_count"),
        total("revenue_usd").alias("revenue_usd"),
    )


def run_campaign_touch_attribution(
    spark: SparkSession, source_dir: str, *, lookback_days: int = 30
) -> DataFrame:
    """Attribute each order to its first-touch and last-touch campaigns."""
    shop = Shop(spark, source_dir)
    return campaign_touch_attribution(shop.orders, shop.sessions, lookback_days)
