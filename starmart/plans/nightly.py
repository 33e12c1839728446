"""Nightly incremental load: ingest deliveries, update the warehouse and publish reports.

Sources only grow. The large page dimension and the refund fact table are therefore append-only,
which keeps their surrogate ids stable. The other fact tables receive only changed rows.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.ingest.pageview_files import append_new_pageviews, get_malformed_lines
from starmart.ingest.session_sheets import append_session_batches
from starmart.ingest.user_extracts import upsert_dim_user
from starmart.operators.changes import count_differences, count_id_differences
from starmart.operators.frames import union_all
from starmart.operators.id_sets import deduplicate_rows
from starmart.operators.keys import require_stable_ids
from starmart.operators.sizes import limit_task_size
from starmart.plans.publish import publish_warehouse_reports
from starmart.plans.runs import DataFrameBuilder, JobRun
from starmart.quality.repairs import link_orders
from starmart.schemas import DIM_USER, PAGEVIEWS, SESSIONS, TableSpec
from starmart.session import map_concurrently
from starmart.sinks.loads import append_missing, append_with_surrogate_ids, synchronize
from starmart.sinks.tables import Store, Table
from starmart.sources.shop import Shop
from starmart.warehouse import dimensions, item_facts
from starmart.warehouse.daily_facts import get_returned_lines, roll_up, get_sold_lines
from starmart.warehouse.pages import viewed_pages

DELIVERIES = (schemas.SESSION_IMPORTS, schemas.PAGEVIEW_LINES, schemas.USER_EXTRACTS)
DIMENSIONS = (schemas.DIM_LANDING_PAGE, schemas.DIM_DATE, schemas.DIM_PRODUCT, DIM_USER)
FACTS = (
    schemas.FACT_SALES,
    schemas.FACT_RETURNS,
    schemas.FACT_PURCHASED_ITEMS,
    schemas.FACT_RETURNED_ITEMS,
    schemas.FACT_REFUNDED_ITEMS,
)
NATURAL_KEYS = {
    schemas.DIM_LANDING_PAGE: schemas.PAGEVIEW_ID,
    schemas.FACT_REFUNDED_ITEMS: "order_item_refund_id",
}


def nightly_load(
    shop: Shop, deliveries: Shop, warehouse: Store, report_store: Store
) -> DataFrame:
    """Apply the deliveries, update nine tables and publish reports; return a change summary.

    Missing warehouse tables first get an initial load from the existing sources. Baseline table
    versions are recorded before the update, so a resumed run still reports the full change.
    """
    source_dfs = [
        *map(shop.table, schemas.SOURCE_TABLES),
        *map(deliveries.table, DELIVERIES),
    ]
    landed_dfs = map(warehouse.folder("landed").read_or_empty, (SESSIONS, PAGEVIEWS))
    with limit_task_size(*source_dfs, *landed_dfs):
        return _run_incremental_load(shop, deliveries, warehouse, report_store)


def _run_incremental_load(
    shop: Shop, deliveries: Shop, warehouse: Store, report_store: Store
) -> DataFrame:
    run = JobRun(warehouse, "nightly_summary", (shop.pin(), deliveries.pin(DELIVERIES)))
    tables = {spec: warehouse.table(spec) for spec in DIMENSIONS + FACTS}
    _load_tables(
        shop, warehouse, [spec for spec, table in tables.items() if not table.exists()]
    )

    def get_table_versions() -> DataFrame:
        versions = [
            {"name": table.name, "version": table.version()}
            for table in tables.values()
        ]
        return shop.spark.createDataFrame(pa.Table.from_pylist(versions))

    baseline_versions = dict(
        run.write_all({"nightly_baseline": get_table_versions})[
            "nightly_baseline"
        ].collect()
    )
    updated_shop = _apply_deliveries(shop, deliveries, warehouse)
    _load_tables(
        updated_shop, warehouse, [spec for spec in tables if spec is not DIM_USER]
    )
    for spec, natural_key in NATURAL_KEYS.items():
        table = tables[spec]
        baseline_df = table.read(version=baseline_versions[spec.name])
        require_stable_ids(
            baseline_df, table.read(), *table.key, natural_key, table.location
        )
    map_concurrently(shop.spark, Table.renew_manifest, tables.values())
    report_counts = publish_warehouse_reports(updated_shop, warehouse, report_store)
    change_counts = [
        _count_changes(spec, table, baseline_versions[spec.name])
        for spec, table in tables.items()
    ]
    return run.finish(
        union_all([*change_counts, report_counts.toDF("output_name", "row_count")])
    )


def _apply_deliveries(shop: Shop, deliveries: Shop, warehouse: Store) -> Shop:
    """Ingest deliveries and return the updated sources. Data in ``landed`` is stored unrepaired."""
    landing_store = warehouse.folder("landed")
    pageview_lines = deliveries.table(schemas.PAGEVIEW_LINES)

    def load_sessions() -> DataFrame:
        append_missing(landing_store.table(SESSIONS), shop.sessions)
        append_session_batches(landing_store, deliveries.table(schemas.SESSION_IMPORTS))
        return landing_store.table(SESSIONS).read()

    def load_pageviews() -> DataFrame:
        append_missing(
            landing_store.table(PAGEVIEWS),
            deduplicate_rows(shop.pageviews, schemas.PAGEVIEW_ID),
        )
        append_new_pageviews(landing_store.table(PAGEVIEWS), pageview_lines)
        landing_store.table(schemas.QUARANTINED_LINES).replace(
            get_malformed_lines(pageview_lines)
        )
        return landing_store.table(PAGEVIEWS).read()

    def load_users() -> DataFrame:
        append_missing(
            warehouse.table(DIM_USER), dimensions.build_user_dimension(shop.users)
        )
        upsert_dim_user(warehouse, deliveries.table(schemas.USER_EXTRACTS))
        return warehouse.table(DIM_USER).read()

    updated_dfs = map_concurrently(
        shop.spark, lambda load: load(), (load_sessions, load_pageviews, load_users)
    )
    return shop.with_tables(
        dict(zip((SESSIONS, PAGEVIEWS, schemas.USERS), updated_dfs))
    )


def _get_table_builders(
    shop: Shop, warehouse: Store
) -> dict[TableSpec, DataFrameBuilder]:
    """Return a full-load builder per table, excluding surrogate ids and pages already stored."""
    page_table = warehouse.table(schemas.DIM_LANDING_PAGE)
    stored_pages = page_table.read() if page_table.exists() else None
    items = shop.items
    orders = shop.orders
    refunds = shop.refunds
    get_linked_orders = partial(link_orders, orders, shop.sessions)
    return {
        schemas.DIM_LANDING_PAGE: lambda: viewed_pages(
            shop.pageviews, shop.sessions, stored_pages
        ),
        schemas.DIM_DATE: lambda: dimensions.build_date_dimension(orders),
        schemas.DIM_PRODUCT: lambda: dimensions.build_product_dimension(shop.products),
        schemas.DIM_USER: lambda: dimensions.build_user_dimension(shop.users),
        schemas.FACT_SALES: lambda: roll_up(
            get_sold_lines(items, refunds, get_linked_orders())
        ),
        schemas.FACT_RETURNS: lambda: roll_up(
            get_returned_lines(items, refunds, get_linked_orders())
        ),
        schemas.FACT_RETURNED_ITEMS: lambda: item_facts.returned_items(items),
        schemas.FACT_PURCHASED_ITEMS: lambda: item_facts.aggregate_purchased_items(
            item_facts.validate_items(items, orders)
        ),
        schemas.FACT_REFUNDED_ITEMS: lambda: item_facts.refunded_items(
            item_facts.validate_refunds(refunds, items, orders)
        ),
    }


def _load_tables(shop: Shop, warehouse: Store, specs: list[TableSpec]) -> None:
    """Synchronize the given tables with the sources, loading dimensions before facts."""
    builders = _get_table_builders(shop, warehouse)
    key_sources = {
        schemas.DIM_LANDING_PAGE: shop.pageviews,
        schemas.FACT_REFUNDED_ITEMS: shop.refunds,
    }

    def load_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        df = builders[spec]()
        if spec in NATURAL_KEYS:
            append_with_surrogate_ids(
                table, df, NATURAL_KEYS[spec], keys_within=key_sources[spec]
            )
        else:
            synchronize(table, df)

    for group in (DIMENSIONS, FACTS):
        map_concurrently(
            shop.spark, load_table, [spec for spec in group if spec in specs]
        )


def _count_changes(spec: TableSpec, table: Table, baseline_version: int) -> DataFrame:
    """Count a table's rows, and those added and removed since the baseline version.

    Rows with surrogate ids are never updated, so those tables are compared by id only.
    """
    old_df, new_df = (
        df.select(*spec.columns)
        for df in (table.read(version=baseline_version), table.read())
    )
    if table.version() == baseline_version:
        counts = new_df.selectExpr(
            "count(*) as row_count", "0L as rows_added", "0L as rows_removed"
        )
    elif spec in NATURAL_KEYS:
        counts = count_id_differences(old_df, new_df, *spec.key)
    else:
        counts = count_differences(old_df, new_df)
    return counts.select(F.lit(spec.name).alias("output_name"), "*")


def run_nightly_load(
    spark: SparkSession,
    source_dir: str,
    delivery_dir: str | None = None,
    warehouse_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Load session sheets, pageview files and user extracts into the warehouse; publish reports.

    ``delivery_dir`` defaults to ``source_dir``.
    """
    shop = Shop(spark, source_dir)
    deliveries = Shop(spark, delivery_dir or source_dir)
    return nightly_load(
        shop, deliveries, Store(spark, warehouse_dir), Store(spark, report_dir)
    )
