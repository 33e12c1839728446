"""Full load of the star schema from the raw sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import total
from starmart.operators.frames import count_table_rows, union_all
from starmart.operators.sizes import limit_task_size
from starmart.plans.runs import JobRun
from starmart.quality.key_checks import foreign_key_report, source_key_violations
from starmart.quality.repairs import link_orders
from starmart.quality.schema_checks import profile_sources
from starmart.schemas import (
    DIM_DATE,
    DIM_LANDING_PAGE,
    DIM_PRODUCT,
    DIM_USER,
    FACT_RETURNS,
    FACT_SALES,
    SOURCE_TABLES,
    TableSpec,
)
from starmart.session import map_concurrently
from starmart.sinks.scratch import Scratch
from starmart.sinks.tables import StagedWrite, Store
from starmart.sinks.views import publish_manifests
from starmart.sources.shop import Shop
from starmart.warehouse.daily_facts import daily_facts, require_facts_reconcile
from starmart.warehouse.dimensions import (
    build_date_dimension,
    build_product_dimension,
    build_user_dimension,
)
from starmart.warehouse.pages import page_dimension

FACTS = (FACT_SALES, FACT_RETURNS)


def build_warehouse(shop: Shop, warehouse: Store) -> DataFrame:
    """Validate and repair the sources, then write four dimensions and two fact tables.

    A column type mismatch fails the build. Primary and foreign key violations are expected in raw
    data, so they are reported in three ``source_*`` tables and then repaired or kept. Every table
    gets a manifest for external tools. Returns the row count of each dimension and fact table.
    """
    shop.verify_schemas()
    with limit_task_size(*map(shop.table, SOURCE_TABLES)):
        return _build_and_summarize(shop, warehouse)


def _build_and_summarize(shop: Shop, warehouse: Store) -> DataFrame:
    run = JobRun(warehouse, "build_summary", shop.pin())
    run.write_all(
        {
            "source_column_report": lambda: profile_sources(shop),
            "source_key_violations": lambda: source_key_violations(shop),
            "source_link_report": lambda: foreign_key_report(shop.table),
        }
    )
    # Stage the facts concurrently with the dimensions, but commit them only afterwards.
    steps = (_write_dimensions, _stage_facts)
    dimensions, staged_writes = map_concurrently(
        shop.spark, lambda step: step(shop, run), steps
    )
    for staged_write in staged_writes:
        staged_write.commit()
    publish_manifests(warehouse)
    fact_summaries = [
        _summarize_fact(spec.name, warehouse.table(spec).read()) for spec in FACTS
    ]
    return run.finish(union_all([count_table_rows(dimensions), *fact_summaries]))


def _write_dimensions(shop: Shop, run: JobRun) -> dict[str, DataFrame]:
    return run.write_all(
        {
            DIM_LANDING_PAGE: lambda: page_dimension(shop.pageviews, shop.sessions),
            DIM_DATE: lambda: build_date_dimension(shop.orders),
            DIM_PRODUCT: lambda: build_product_dimension(shop.products),
            DIM_USER: lambda: build_user_dimension(shop.users),
        },
        check_keys=True,
    )


def _stage_facts(shop: Shop, run: JobRun) -> list[StagedWrite]:
    """Stage both facts unless already written; raise if they do not reconcile with order items."""
    if all(run.has_written(spec) for spec in FACTS):
        return []
    with Scratch("linked-orders") as scratch:
        orders = shop.orders.select(
            "order_id", "created_at", "user_id", "website_session_id"
        )
        linked_orders = scratch.write(link_orders(orders, shop.sessions))
        facts = daily_facts(shop.items, shop.refunds, linked_orders)

        def stage_fact(spec: TableSpec) -> StagedWrite:
            return run.store.table(spec).draft(facts[spec], label=run.label)

        staged_sales, staged_returns = map_concurrently(shop.spark, stage_fact, FACTS)
    require_facts_reconcile(
        staged_sales.rows, staged_returns.rows, shop.items, shop.orders
    )
    return [staged_sales, staged_returns]


def _summarize_fact(name: str, fact_df: DataFrame) -> DataFrame:
    return fact_df.select(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        total("revenue_usd").alias("revenue_usd"),
    )


def run_build_warehouse(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the star schema from the seven source tables, resuming an interrupted build."""
    return build_warehouse(Shop(spark, source_dir), Store(spark, output_dir))
