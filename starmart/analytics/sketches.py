"""Approximate aggregations using fixed-size sketches that merge across partitions and periods."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import format_month, to_month_start
from starmart.functions.text import strip_query_string
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop

# 2**14 HyperLogLog registers take at most 8 KB and give a standard error of 0.8%.
REACH_PRECISION = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_reach_sketches(pageviews: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of session ids for each ``page`` and ``month``."""
    return (
        pageviews.dropna(subset=["website_session_id", "created_at", "pageview_url"])
        .groupBy(
            strip_query_string("pageview_url").alias("page"),
            to_month_start("created_at").alias("month"),
        )
        .agg(F.hll_sketch_agg("website_session_id", REACH_PRECISION).alias("sketch"))
    )


def estimate_page_reach(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Estimate distinct sessions per page and period by merging the monthly sketches.

    Each expression in ``periods`` maps the month to a period label, such as its year.
    """
    return (
        sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("page", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_sessions"))
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order price per year and primary product."""
    quantiles = F.percentile_approx(
        "price_usd", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.where(F.col("price_usd").isNotNull())
        .groupBy(F.year("created_at").alias("order_year"), "primary_product_id")
        .agg(
            F.count("*").alias("order_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def run_approx_page_reach(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly session sketches per page, and estimate monthly and all-time reach."""
    sketches = build_monthly_reach_sketches(Shop(spark, source_dir).pageviews)
    stored_sketches = (
        Store(spark, output_dir).table("page_reach_sketches").replace(sketches)
    )
    return estimate_page_reach(stored_sketches, format_month("month"), F.lit("all"))


def run_approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per year and primary product."""
    return estimate_order_value_quantiles(Shop(spark, source_dir).orders)
