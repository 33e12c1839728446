"""A denormalized view of orders and their related tables, for ad-hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import deduplicate_by_key
from starmart.operators.joins import fan_out_join, skew_join
from starmart.quality.repairs import link_orders
from starmart.schemas import PAGEVIEW_ID, SESSION_ID, USER_ATTRIBUTES
from starmart.sources.shop import Shop

ITEM_ID = "order_item_id"
ORDER_COLUMNS = (
    "user_id",
    "website_session_id",
    "primary_product_id",
    "price_usd",
    "items_purchased",
    "cogs_usd",
)
SESSION_COLUMNS = (
    "is_repeat_session",
    "utm_source",
    "utm_campaign",
    "utm_content",
    "device_type",
    "http_referer",
)


def order_wide_view(shop: Shop) -> DataFrame:
    """Denormalize orders that have a timestamp and a known user, session and primary product.

    Each order yields one row for every combination of its session's pageviews and its items, so
    its amounts must not be summed over this view. The lookup joins run before the two fan-out
    joins, so the rows produced by the pageview fan-out are never shuffled.
    """
    products = deduplicate_by_key(
        shop.products, "product_id", "product_name", "created_at"
    ).toDF("primary_product_id", "product_name", "product_created_date")
    users = deduplicate_by_key(shop.users, "user_id", *USER_ATTRIBUTES)
    items = shop.items.select(
        "order_id",
        ITEM_ID,
        F.col("product_id").alias("item_product_id"),
        F.col("price_usd").alias("item_price_usd"),
    )
    pageviews = shop.pageviews.select(
        PAGEVIEW_ID, SESSION_ID, "pageview_url"
    ).distinct()

    orders = link_orders(
        shop.orders.where(F.col("created_at").isNotNull()), shop.sessions
    )
    wide_df = skew_join(
        orders, shop.sessions.select(SESSION_ID, *SESSION_COLUMNS), SESSION_ID
    )
    wide_df = skew_join(wide_df, users, "user_id", keys_like=shop.orders)
    wide_df = skew_join(wide_df, products, "primary_product_id", keys_like=shop.orders)
    wide_df = fan_out_join(
        wide_df,
        items,
        "order_id",
        parent_id=["order_id"],
        child_id=[ITEM_ID],
        parents_like=shop.orders,
    )
    wide_df = fan_out_join(
        wide_df,
        pageviews,
        SESSION_ID,
        parent_id=["order_id", ITEM_ID],
        child_id=[PAGEVIEW_ID],
        children_like=shop.pageviews,
    )
    return wide_df.select(
        "order_id",
        F.col("created_at").alias("order_date"),
        *ORDER_COLUMNS,
        *USER_ATTRIBUTES,
        *SESSION_COLUMNS,
        "pageview_url",
        "product_name",
        "product_created_date",
        "item_product_id",
        "item_price_usd",
        F.month("created_at").alias("month"),
        F.quarter("created_at").alias("quarter"),
        F.year("created_at").alias("year"),
    )


def run_order_wide_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denormalize orders with user, session, pageview, primary product, item and date columns."""
    return order_wide_view(Shop(spark, source_dir))
