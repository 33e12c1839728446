"""Order attribution reports by page, campaign and device.

``linked_orders`` are orders after the session backfill. Where an order would match multiple
pageviews or sessions, orders are pre-aggregated per session or user and the counts are summed.
This avoids many-to-many joins and distinct counts of orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import total
from starmart.operators.joins import skew_join
from starmart.quality.repairs import link_orders
from starmart.reports.products import aggregate_by_product_name
from starmart.schemas import SESSION_ID
from starmart.sources.shop import Shop
from starmart.warehouse.daily_facts import build_order_lines

COMPARED_DEVICES = ("mobile", "desktop")


def aggregate_orders_by_session(orders: DataFrame) -> DataFrame:
    """Return ``order_count`` and ``revenue_usd`` per non-null session id."""
    return (
        orders.where(F.col(SESSION_ID).isNotNull())
        .groupBy(SESSION_ID)
        .agg(F.count("*").alias("order_count"), total("price_usd").alias("revenue_usd"))
    )


def orders_by_campaign(linked_orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count orders by their session's campaign, highest count first."""
    return _rank_by_order_count(
        _get_converted_sessions(linked_orders, sessions, "utm_campaign"), "utm_campaign"
    )


def orders_by_page(
    pageviews: DataFrame, linked_orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count orders per URL viewed in their session, highest first, ignoring orphan pageviews."""
    ranked = _count_orders_by_viewed_url(pageviews, linked_orders, sessions)
    return ranked.withColumnRenamed("order_count", "number_of_orders")


def page_campaign_orders(
    pages: DataFrame, linked_orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count orders per viewed URL, campaign and source, highest count first.

    ``pages`` is the pageviews or ``dim_landing_page``; every viewed page counts as a landing page.
    """
    pages_with_url = pages.where(F.col("pageview_url").isNotNull())
    ranked = _count_orders_by_viewed_url(
        pages_with_url, linked_orders, sessions, "utm_campaign", "utm_source"
    )
    return ranked.withColumnRenamed("pageview_url", "landing_page")


def orders_by_user_device(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count orders per device type, attributing each order to every device its buyer has used."""
    order_counts = orders.groupBy("user_id").agg(F.count("*").alias("order_count"))
    user_devices = sessions.select("user_id", "device_type").distinct()
    ranked = _rank_by_order_count(
        user_devices.join(order_counts, "user_id"), "device_type"
    )
    return ranked.withColumnRenamed("order_count", "number_of_orders")


def device_product_sales(
    items: DataFrame, linked_orders: DataFrame, sessions: DataFrame, products: DataFrame
) -> DataFrame:
    """Count units sold by session device type and product name, best sellers first per device."""
    units = _count_units_by_device(items, linked_orders, sessions, products)
    return units.orderBy("device_type", F.desc("product_sales"), "product_name")


def device_product_mix(
    items: DataFrame, linked_orders: DataFrame, sessions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return mobile and desktop units per product name, with its share of each device's total."""
    device_sessions = sessions.where(F.col("device_type").isin(*COMPARED_DEVICES))
    units = _count_units_by_device(items, linked_orders, device_sessions, products)
    mix = units.groupBy("product_name").agg(
        *[
            F.sum(
                F.when(
                    F.col("device_type") == device, F.col("product_sales")
                ).otherwise(0)
            ).alias(f"{device}_units")
            for device in COMPARED_DEVICES
        ]
    )

    def share(column: str) -> Column:
        """Divide by the column total. The unpartitioned window has one row per product name."""
        return F.try_divide(column, F.sum(column).over(Window.partitionBy()))

    return mix.withColumns(
        {f"{name}_share": share(f"{name}_units") for name in COMPARED_DEVICES}
    )


def _get_converted_sessions(
    linked_orders: DataFrame, sessions: DataFrame, *utm_columns: str
) -> DataFrame:
    order_counts = aggregate_orders_by_session(linked_orders).select(
        SESSION_ID, "order_count"
    )
    return order_counts.join(sessions.select(SESSION_ID, *utm_columns), SESSION_ID)


def _count_orders_by_viewed_url(
    pageviews: DataFrame,
    linked_orders: DataFrame,
    sessions: DataFrame,
    *utm_columns: str,
) -> DataFrame:
    converted_sessions = _get_converted_sessions(linked_orders, sessions, *utm_columns)
    views = pageviews.select(SESSION_ID, "pageview_url")
    session_urls = skew_join(views, converted_sessions, SESSION_ID).distinct()
    return _rank_by_order_count(session_urls, "pageview_url", *utm_columns)


def _rank_by_order_count(order_counts: DataFrame, *group_by: str) -> DataFrame:
    totals = order_counts.groupBy(*group_by).agg(
        F.sum("order_count").alias("order_count")
    )
    return totals.orderBy(F.desc("order_count"), *group_by)


def _count_units_by_device(
    items: DataFrame, linked_orders: DataFrame, sessions: DataFrame, products: DataFrame
) -> DataFrame:
    product_units = (
        build_order_lines(items, linked_orders)
        .groupBy(SESSION_ID, "product_id")
        .count()
        .join(sessions.select(SESSION_ID, "device_type"), SESSION_ID)
        .groupBy("device_type", "product_id")
        .agg(F.sum("count").alias("product_sales"))
    )
    return aggregate_by_product_name(product_units, products, ["device_type"])


def run_orders_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank marketing campaigns by the number of orders attributed to their sessions."""
    shop = Shop(spark, source_dir)
    return orders_by_campaign(link_orders(shop.orders, shop.sessions), shop.sessions)


def run_orders_by_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders per page viewed in the order's session."""
    shop = Shop(spark, source_dir)
    return orders_by_page(
        shop.pageviews, link_orders(shop.orders, shop.sessions), shop.sessions
    )


def run_page_campaign_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders per viewed page, campaign and traffic source."""
    shop = Shop(spark, source_dir)
    linked_orders = link_orders(shop.orders, shop.sessions)
    return page_campaign_orders(shop.pageviews, linked_orders, shop.sessions)


def run_orders_by_user_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders per device type used in any of the buyer's sessions."""
    shop = Shop(spark, source_dir)
    return orders_by_user_device(shop.orders, shop.sessions)


def run_device_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count units sold by session device type and product."""
    shop = Shop(spark, source_dir)
    linked_orders = link_orders(shop.orders, shop.sessions)
    return device_product_sales(shop.items, linked_orders, shop.sessions, shop.products)


def run_device_product_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the product mix of mobile and desktop orders."""
    shop = Shop(spark, source_dir)
    linked_orders = link_orders(shop.orders, shop.sessions)
    return device_product_mix(shop.items, linked_orders, shop.sessions, shop.products)
