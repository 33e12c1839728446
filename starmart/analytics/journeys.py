"""Clickstream analytics: landing page conversion, funnels and order probability per page.

A session counts as converted only if an order references it directly. Backfilled session ids
are placeholders and do not reflect what happened in that session.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import strip_query_string
from starmart.operators.absorption import compute_success_probability
from starmart.operators.frames import union_all
from starmart.operators.joins import skew_join
from starmart.operators.timeline import add_next_value
from starmart.schemas import PAGEVIEW_ID, SESSION_ID, TIMESTAMP
from starmart.sinks.scratch import Scratch
from starmart.sources.shop import Shop
from starmart.warehouse.pages import get_landing_pageviews

CHECKOUT_STEPS = {
    "bag": "/bag",
    "address": "/checkout/address",
    "payment": "/checkout/payment",
}

# Sentinel page and timestamp for the synthetic pageview that represents an order.
# Query strings are stripped, so no real page contains a question mark.
ORDER_PAGE = "?order"
END_OF_TIME = "+200000-01-01"


def with_ordered_flag(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add an ``ordered`` flag for sessions referenced by an order. Expects one row per session."""
    converted_sessions = (
        orders.select(SESSION_ID).distinct().withColumn("ordered", F.lit(True))
    )
    flagged = sessions.join(converted_sessions, SESSION_ID, "left")
    return flagged.withColumn("ordered", F.col("ordered").isNotNull())


def landing_page_conversion(
    pageviews: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate sessions, bounces and conversion rate by actual landing page and traffic source."""
    landing_views = get_landing_pageviews(pageviews).join(
        sessions.select(SESSION_ID, "utm_source"), SESSION_ID
    )
    return (
        with_ordered_flag(landing_views, orders)
        .groupBy(F.col("pageview_url").alias("landing_page"), "utm_source")
        .agg(
            F.count("*").alias("session_count"),
            F.count_if("bounced").alias("bounced_sessions"),
            F.count_if("ordered").alias("ordering_sessions"),
            (F.count_if("ordered") / F.count("*")).alias("conversion_rate"),
        )
    )


def compute_funnel_depth(pageviews: DataFrame, urls: list[str]) -> DataFrame:
    """Compute ``depth``, the number of URLs viewed in order, for each session entering the funnel.

    Each step keeps only the session's earliest view after the previous step. State is therefore
    one row per session, and a session's pageviews never need to be collected in one place.
    """
    valid_views = pageviews.dropna(subset=[SESSION_ID, "created_at"])
    views = valid_views.withColumn("view", F.struct("created_at", PAGEVIEW_ID))
    steps: list[DataFrame] = []
    for url in urls:
        candidates = views.where(F.col("pageview_url") == url).select(
            SESSION_ID, "view"
        )
        if steps:
            candidates = skew_join(candidates, steps[-1], SESSION_ID)
            candidates = candidates.where(F.col("view") > F.col("reached_at"))
        steps.append(
            candidates.groupBy(SESSION_ID).agg(F.min("view").alias("reached_at"))
        )
    return (
        union_all(steps).groupBy(SESSION_ID).agg(F.count("reached_at").alias("depth"))
    )


def checkout_funnel(
    pageviews: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    steps: Mapping[str, str] = CHECKOUT_STEPS,
) -> DataFrame:
    """Count sessions per device type: in total, at each step, and converted after all steps."""
    depth = F.col("depth")
    progress = with_ordered_flag(
        compute_funnel_depth(pageviews, list(steps.values())), orders
    )
    return (
        sessions.join(progress, SESSION_ID, "left")
        .groupBy("device_type")
        .agg(
            F.count("*").alias("session_count"),
            *[
                F.count_if(depth > index).alias(f"reached_{name}")
                for index, name in enumerate(steps)
            ],
            F.count_if((depth == len(steps)) & F.col("ordered")).alias("ordered"),
        )
    )


def page_moves(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Count transitions from ``page`` to ``next_page``.

    A session's last view has a null ``next_page``, and ``ordered`` marks whether it converted.
    Orders are added as synthetic final pageviews, so a single pass over the sessions finds both
    transitions and conversions.
    """
    views = pageviews.select(
        SESSION_ID,
        "created_at",
        PAGEVIEW_ID,
        strip_query_string("pageview_url").alias("page"),
    )
    order_events = orders.select(
        SESSION_ID, F.lit(END_OF_TIME).cast(TIMESTAMP), F.lit(0), F.lit(ORDER_PAGE)
    )
    events = views.union(order_events).dropna()
    transitions = add_next_value(
        events, SESSION_ID, ["created_at", PAGEVIEW_ID], "page"
    )
    return (
        transitions.where(F.col("page") != ORDER_PAGE)
        .groupBy("page", "next_page")
        .count()
        .select(
            "page",
            F.nullif("next_page", F.lit(ORDER_PAGE)).alias("next_page"),
            F.col("next_page").eqNullSafe(ORDER_PAGE).alias("ordered"),
            "count",
        )
    )


def compute_page_order_probability(
    pageviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute views and order probability per page, using a Markov chain of page transitions."""
    transitions = Scratch("page-moves").write(page_moves(pageviews, orders))
    probabilities = compute_success_probability(
        transitions.toDF("state", "next_state", "succeeds", "count")
    )
    view_counts = transitions.groupBy("page").agg(F.sum("count").alias("view_count"))
    return view_counts.join(probabilities.toDF("page", "order_probability"), "page")


def run_landing_page_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure bounces and conversion for each actual landing page and traffic source."""
    shop = Shop(spark, source_dir)
    return landing_page_conversion(shop.pageviews, shop.sessions, shop.orders)


def run_checkout_funnel(
    spark: SparkSession, source_dir: str, *, steps: Mapping[str, str] = CHECKOUT_STEPS
) -> DataFrame:
    """Report how many sessions reach each checkout step in order and convert, by device type."""
    shop = Shop(spark, source_dir)
    return checkout_funnel(shop.pageviews, shop.sessions, shop.orders, steps)


def run_page_order_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the probability that a visitor to each page goes on to place an order."""
    shop = Shop(spark, source_dir)
    return compute_page_order_probability(shop.pageviews, shop.orders)
