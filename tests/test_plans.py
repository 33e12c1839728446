"""End-to-end and restart tests for source consolidation, the warehouse build and publishing."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.errors import IntegrityError, SchemaError
from starmart.plans import build
from starmart.plans.consolidate import run_consolidate_sources
from starmart.plans.publish import (
    run_publish_source_reports,
    run_publish_warehouse_reports,
)
from starmart.plans.runs import JobRun
from starmart.quality.schema_checks import run_validate_source_schemas
from starmart.reports.revenue import monthly_revenue
from starmart.reports.slices import run_slice_sales
from starmart.schemas import (
    DIM_DATE,
    FACT_RETURNED_ITEMS,
    FACT_RETURNS,
    FACT_SALES,
    PRODUCTS,
)
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop
from starmart.warehouse.checks import run_check_star_links
from starmart.warehouse.daily_facts import daily_facts
from starmart.warehouse.pages import run_load_dim_landing_page
from tests.support import (
    Stopped,
    assert_matches_sql,
    create_dataframe,
    read_library_sql,
    collect_rows,
    run_with_restarts,
    write_input_tables,
)

RENAMED_COLUMNS = {
    "region_sales_profit": ["state", "country", "total_sales", "total_profit"],
    "monthly_sales": ["year_month", "total_sales"],
}


@pytest.fixture(scope="module")
def warehouse(spark, messy_dir, tmp_path_factory):
    """Build a warehouse from consolidated sources, repeatedly failing and restarting both jobs."""
    landing_dir, warehouse_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("landed", "warehouse")
    )
    summary_df = run_with_restarts(
        lambda: run_consolidate_sources(spark, messy_dir, landing_dir)
    )
    assert_matches_sql(summary_df, messy_dir, read_library_sql("consolidate_sources"))
    run_with_restarts(
        lambda: build.run_build_warehouse(spark, landing_dir, warehouse_dir)
    )
    return Store(spark, warehouse_dir)


def test_restarted_build_writes_each_report_and_dimension_once(warehouse):
    table_names = [
        "source_column_report",
        "source_key_violations",
        "source_link_report",
        "dim_user",
    ]
    assert [warehouse.table(name).version() for name in table_names] == [1, 1, 1, 1]


def test_star_schema_queries_match_sql_on_sources(spark, warehouse, messy_dir):
    orders_df = Shop(spark, messy_dir).orders
    dim_date_df = warehouse.table(DIM_DATE).read()
    results = {
        "slice_sales": run_slice_sales(spark, warehouse.location),
        "check_star_links": run_check_star_links(spark, warehouse.location),
        "monthly_revenue": monthly_revenue(orders_df, dim_date_df),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, messy_dir, read_library_sql(name))


def test_facts_failing_reconciliation_are_not_published(
    spark, messy_dir, store, monkeypatch
):
    def build_facts_with_missing_returns(*tables):
        facts = daily_facts(*tables)
        return {**facts, FACT_RETURNS: facts[FACT_RETURNS].where(F.isnotnull("date"))}

    monkeypatch.setattr(build, "daily_facts", build_facts_with_missing_returns)
    with pytest.raises(IntegrityError, match="ordered items"):
        build.run_build_warehouse(spark, messy_dir, store.location)
    assert not store.table(FACT_SALES).exists()
    assert not store.table(FACT_RETURNS).exists()


@pytest.mark.parametrize(
    "job",
    [build.run_build_warehouse, run_consolidate_sources, run_validate_source_schemas],
)
def test_schema_mismatch_fails_job_before_any_write(spark, tmp_path, store, job):
    source_dir = write_input_tables(tmp_path / "shop", {})
    invalid_table = create_dataframe(
        spark, "product_id string, product_name string", [("1", "lamp")]
    ).toArrow()
    for file in Path(source_dir).glob(f"{PRODUCTS.name}.parquet/*"):
        pq.write_table(invalid_table, file)
    with pytest.raises(
        SchemaError, match="product_id should be bigint.*created_at.*missing"
    ):
        job(spark, source_dir, store.location)
    assert not Path(store.location).exists()


def test_run_resumes_only_if_unfinished_with_same_inputs(spark, store):
    def run_and_get_versions(
        inputs, second_builder=lambda: spark.range(2), finish=False
    ):
        run = JobRun(store, "summary", inputs)
        run.write_all({"first": lambda: spark.range(1), "second": second_builder})
        if finish:
            run.finish(spark.range(1))
        return [store.table(name).version() for name in ("first", "second")]

    def simulate_failure():
        raise Stopped

    with pytest.raises(Stopped):
        run_and_get_versions("monday", simulate_failure)
    assert run_and_get_versions("monday") == [1, 1]
    assert run_and_get_versions("tuesday", finish=True) == [2, 2]
    assert run_and_get_versions("tuesday") == [3, 3]


def read_published_report(store, folder, name):
    """Return a report's column names and rows, reading its files in name order without Spark."""
    (location,) = store.folder(folder).table(name).folders_in_use()
    table = pq.read_table(sorted(map(str, Path(location).glob("*.parquet"))))
    return table.column_names, [tuple(row.values()) for row in table.to_pylist()]


def test_republishing_overwrites_reports_using_new_options(spark, messy_dir, store):
    run_publish_source_reports(spark, messy_dir, store.location)
    options = {"top_days": 4, "top_spenders": 1, "purchase_month": "1999-01"}
    row_counts = dict(
        collect_rows(
            run_publish_source_reports(spark, messy_dir, store.location, **options)
        )
    )
    changed_reports = ("top_refund_days", "top_spenders_named", "daily_purchases")
    assert [row_counts[name] for name in changed_reports] == [4, 1, 0]


def test_warehouse_reports_read_stored_fact_table(spark, messy_dir, store):
    run_load_dim_landing_page(spark, messy_dir, store.location)
    fact_df = create_dataframe(
        spark, FACT_RETURNED_ITEMS, [(1, 1, "1.00", 41, "1.00", "2022-06-06")]
    )
    store.table(FACT_RETURNED_ITEMS).replace(fact_df)
    run_publish_warehouse_reports(
        spark, messy_dir, store.location, warehouse_dir=store.location
    )
    _, rows = read_published_report(
        store, "warehouse_reports", "returned_items_by_weekday"
    )
    assert rows == [("Monday", 41)]
