"""Referential integrity checks between fact and dimension tables.

Facts retain unknown products and users, and a return may fall on a day without orders. Dashboards
that inner-join the dimensions silently drop these orphaned rows, so the checks count them.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.quality.key_checks import foreign_key_report
from starmart.quality.repairs import link_orders
from starmart.schemas import (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_USER,
    FACT_SALES,
    STAR_FOREIGN_KEYS,
    TableSpec,
)
from starmart.session import map_concurrently
from starmart.sinks.scratch import Scratch
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop
from starmart.warehouse.daily_facts import daily_facts
from starmart.warehouse.dimensions import build_date_dimension


def _build_star_from_sources(shop: Shop) -> dict[TableSpec, DataFrame]:
    """Return the facts a warehouse build would write, plus tables containing the dimension keys."""
    facts = daily_facts(
        shop.items, shop.refunds, link_orders(shop.orders, shop.sessions)
    )
    return {
        **dict(
            zip(
                facts,
                map_concurrently(shop.spark, Scratch("facts").write, facts.values()),
            )
        ),
        DIM_DATE: build_date_dimension(shop.orders),
        DIM_PRODUCT: shop.products,
        DIM_USER: shop.users,
    }


def run_check_star_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count fact rows with no matching dimension row, in a warehouse or its pre-build sources."""
    shop = Shop(spark, source_dir)
    if Store(spark, source_dir).table(FACT_SALES).exists():
        return foreign_key_report(shop.table, STAR_FOREIGN_KEYS)
    return foreign_key_report(_build_star_from_sources(shop).get, STAR_FOREIGN_KEYS)
