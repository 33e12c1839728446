"""Incremental refresh of the sales fact as orders, items and refunds arrive."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import before, to_day
from starmart.operators.changes import diff
from starmart.operators.frames import is_in_null_safe, union_all
from starmart.operators.joins import lookup_join
from starmart.operators.keys import filter_by_keys
from starmart.quality.repairs import link_orders
from starmart.schemas import FACT_SALES
from starmart.sinks.scratch import Scratch
from starmart.sinks.tables import Store, Table
from starmart.sources.shop import Shop
from starmart.warehouse.daily_facts import roll_up, get_sold_lines


class SalesInputs(NamedTuple):
    """The three source tables whose new rows affect the sales fact."""

    orders: DataFrame
    items: DataFrame
    refunds: DataFrame

    def where(self, condition: Column) -> "SalesInputs":
        """Filter each table by ``condition``."""
        return SalesInputs(*[df.where(condition) for df in self])

    def sales_fact(self, sessions: DataFrame) -> DataFrame:
        """Build the sales fact from these inputs."""
        return roll_up(
            get_sold_lines(self.items, self.refunds, link_orders(self.orders, sessions))
        )


def refresh_sales(
    fact: Table, all_inputs: SalesInputs, new_inputs: SalesInputs, sessions: DataFrame
) -> DataFrame:
    """Merge ``new_inputs``, a subset of ``all_inputs``, into the fact and return the changes.

    A fact row depends only on the orders of one user on one day, so only the affected user-days
    are recomputed and compared with their existing rows. The fact is read only for those days,
    and the other tables are filtered to the affected keys before any shuffle, so the cost scales
    with the new data. The refresh is idempotent. New sessions do not trigger recomputation; only
    a full or a nightly load relinks older orders to them.
    """
    with Scratch("refresh") as scratch:
        orders = all_inputs.orders.withColumn("date", to_day("created_at"))
        affected_orders = filter_by_keys(
            scratch.write(_get_affected_order_ids(all_inputs, new_inputs)),
            orders,
            "order_id",
        )
        user_days = scratch.write(
            affected_orders.select(
                "date", _hash_user_day().alias("user_day")
            ).distinct()
        )
        days = [day for (day,) in user_days.select("date").distinct().collect()]

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            df = df.where(is_in_null_safe(F.col("date"), days)).withColumn(
                "user_day", _hash_user_day()
            )
            return lookup_join(df, user_days, "user_day", "left_semi").drop("user_day")

        existing_sales = filter_affected_rows(
            fact.read(years={day and day.year for day in days})
        )
        orders = scratch.write(filter_affected_rows(orders).drop("date"))
        items = scratch.write(filter_by_keys(orders, all_inputs.items, "order_id"))
        refunds = filter_by_keys(items, all_inputs.refunds, "order_item_id")
        user_sessions = filter_by_keys(orders, sessions, "user_id")
        recomputed_sales = SalesInputs(orders, items, refunds).sales_fact(user_sessions)
        return fact.merge(diff(existing_sales, recomputed_sales, fact.key))


def _hash_user_day() -> Column:
    """Hash user and date into a null-safe join key. A collision only refreshes a few extra rows."""
    return F.xxhash64("user_id", "date")


def _get_affected_order_ids(
    all_inputs: SalesInputs, new_inputs: SalesInputs
) -> DataFrame:
    newly_refunded_items = filter_by_keys(
        new_inputs.refunds, all_inputs.items, "order_item_id"
    )
    change_sources = (new_inputs.orders, new_inputs.items, newly_refunded_items)
    return union_all(df.select("order_id") for df in change_sources).distinct()


def run_refresh_sales_incrementally(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    since: date = date(2024, 6, 1),
) -> DataFrame:
    """Merge rows created on or after ``since``, or with a null timestamp, into the sales fact.

    If the fact does not exist, it is first initialized from the rows created before that date.
    """
    shop = Shop(spark, source_dir)
    fact = Store(spark, output_dir).table(FACT_SALES)
    all_inputs = SalesInputs(shop.orders, shop.items, shop.refunds)
    is_historical = before("created_at", since)
    if not fact.exists():
        fact.replace(all_inputs.where(is_historical).sales_fact(shop.sessions))
    return refresh_sales(
        fact, all_inputs, all_inputs.where(~is_historical), shop.sessions
    )
