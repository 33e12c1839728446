"""Sales and returns fact tables at the grain of day, product, user and session.

Each item with a matching order is counted in exactly one table: returns if it has a refund,
and sales otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import IntegrityError
from starmart.functions.calendar import to_day
from starmart.functions.money import total, sum_or_zero
from starmart.operators.frames import combine_single_rows
from starmart.operators.joins import skew_join
from starmart.quality.repairs import link_orders
from starmart.schemas import COUNT, FACT_RETURNS, FACT_SALES, TableSpec
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop


def build_order_lines(
    items: DataFrame, orders: DataFrame, *, keys_like: DataFrame | None = None
) -> DataFrame:
    """Inner-join items to orders, producing single-unit order lines with the fact columns.

    ``date``, ``user_id`` and ``website_session_id`` come from the order.
    """
    order_headers = orders.select(
        "order_id", to_day("created_at").alias("date"), "user_id", "website_session_id"
    )
    lines = skew_join(items, order_headers, "order_id", keys_like=keys_like)
    return lines.withColumns(
        {"units": F.lit(1).cast(COUNT), "revenue_usd": F.col("price_usd")}
    )


def get_sold_lines(
    items: DataFrame, refunds: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the order lines that have no refund."""
    unrefunded_items = items.join(
        refunds.select("order_item_id").distinct(), "order_item_id", "left_anti"
    )
    return build_order_lines(unrefunded_items, orders, keys_like=items).select(
        *FACT_SALES.columns
    )


def get_first_refunds(refunds: DataFrame) -> DataFrame:
    """Return each refunded item's earliest non-null refund date as ``return_date``."""
    return refunds.groupBy("order_item_id").agg(
        F.min(to_day("created_at")).alias("return_date")
    )


def get_returned_lines(
    items: DataFrame, refunds: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per refunded order line, with ``date`` set to its first refund date."""
    returned_items = items.join(get_first_refunds(refunds), "order_item_id")
    lines = build_order_lines(returned_items, orders, keys_like=items)
    return lines.withColumn("date", F.col("return_date")).select(*FACT_RETURNS.columns)


def sum_measures() -> list[Column]:
    """Return the aggregate expressions that sum the fact measures."""
    return [
        F.sum("units").alias("units"),
        total("revenue_usd").alias("revenue_usd"),
        total("cogs_usd").alias("cogs_usd"),
    ]


def roll_up(facts: DataFrame, group_cols: Sequence[str] = FACT_SALES.key) -> DataFrame:
    """Aggregate order lines or fact rows by ``group_cols``, which defaults to the fact grain."""
    return facts.groupBy(*group_cols).agg(*sum_measures())


def daily_facts(
    items: DataFrame, refunds: DataFrame, linked_orders: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Build the sales and returns facts, keyed by table spec."""
    return {
        FACT_SALES: roll_up(get_sold_lines(items, refunds, linked_orders)),
        FACT_RETURNS: roll_up(get_returned_lines(items, refunds, linked_orders)),
    }


def require_facts_reconcile(
    sales: DataFrame, returns: DataFrame, items: DataFrame, orders: DataFrame
) -> None:
    """Raise ``IntegrityError`` unless sales plus returns match the source order line totals."""

    def compute_grand_total(facts: DataFrame, alias: str) -> DataFrame:
        units = F.coalesce(F.sum("units"), F.lit(0))
        sum_exprs = [
            sum_or_zero(col_name).alias(col_name)
            for col_name in ("revenue_usd", "cogs_usd")
        ]
        return facts.agg(F.struct(units.alias("units"), *sum_exprs).alias(alias))

    loaded, expected = combine_single_rows(
        compute_grand_total(sales.unionByName(returns), "loaded"),
        compute_grand_total(build_order_lines(items, orders), "expected"),
    ).first()
    if loaded != expected:
        raise IntegrityError(
            f"the facts hold {loaded}, but the ordered items are {expected}"
        )


def run_load_fact_sales(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the sales fact table with daily totals for items that were not returned."""
    shop = Shop(spark, source_dir)
    lines = get_sold_lines(
        shop.items, shop.refunds, link_orders(shop.orders, shop.sessions)
    )
    return Store(spark, output_dir).table(FACT_SALES).replace(roll_up(lines))


def run_load_fact_returns(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the returns fact table with daily totals for returned items."""
    shop = Shop(spark, source_dir)
    lines = get_returned_lines(
        shop.items, shop.refunds, link_orders(shop.orders, shop.sessions)
    )
    return Store(spark, output_dir).table(FACT_RETURNS).replace(roll_up(lines))
