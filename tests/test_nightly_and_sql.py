"""End-to-end warehouse tests: nightly loads, SQL access, external readers and reports."""

from datetime import date
from pathlib import Path

import duckdb
import pytest

from starmart import schemas
from starmart.plans import nightly
from starmart.plans.build import run_build_warehouse
from starmart.plans.publish import (
    run_publish_region_reports,
    run_publish_warehouse_reports,
)
from starmart.quality.key_checks import run_foreign_key_dependents
from starmart.reports.slices import run_slice_sales
from starmart.sinks.tables import Store
from starmart.warehouse import dimensions
from starmart.warehouse.daily_facts import run_load_fact_sales
from starmart.warehouse.sql_access import run_query_warehouse_sql
from tests.support import bag, collect_rows, run_with_restarts, write_input_tables

TABLES = nightly.DIMENSIONS + nightly.FACTS


@pytest.fixture(scope="module")
def loaded(spark, tiny_dir, tmp_path_factory):
    """Run the nightly load with repeated failures and restarts; return the warehouse and job."""
    location = str(tmp_path_factory.mktemp("nightly"))

    def run_load():
        return nightly.run_nightly_load(spark, tiny_dir, tiny_dir, location, location)

    run_with_restarts(run_load, tables=["website_sessions", "fact_sales"])
    return Store(spark, location), run_load


def test_nightly_summary_reports_all_changes_after_restarts(loaded):
    warehouse, _ = loaded
    first_summary_df = warehouse.table("nightly_summary").read(version=1)
    summary = {row[0]: row[1:] for row in collect_rows(first_summary_df)}
    assert len(summary) == 21
    assert summary["top_returned_products"] == (2, None, None)
    assert {spec.name: summary[spec.name] for spec in TABLES} == {
        "dim_landing_page": (8, 1, 0),
        "dim_date": (3, 0, 0),
        "dim_product": (3, 0, 0),
        "dim_user": (3, 1, 1),
        "fact_sales": (3, 1, 1),
        "fact_returns": (1, 0, 0),
        "fact_purchased_items": (4, 0, 0),
        "fact_returned_items": (5, 0, 0),
        "fact_refunded_items": (2, 0, 0),
    }


def test_nightly_load_relinks_orders_and_quarantines_invalid_input(loaded):
    warehouse, _ = loaded
    sessions_df = warehouse.table(schemas.FACT_SALES).read().select(schemas.SESSION_ID)
    assert bag(sessions_df) == bag([(5,), (101,), (102,)])
    landing_store = warehouse.folder("landed")
    assert collect_rows(landing_store.table(schemas.QUARANTINED_LINES).read()) == [
        ("a.csv", "broken")
    ]
    sheet_status_df = (
        landing_store.table("session_sheet_verdicts")
        .read()
        .select("sheet_name", "status")
    )
    assert bag(sheet_status_df) == bag([("q1", "appended"), ("q2", "rejected")])
    assert warehouse.table("keyless_user_extracts").read().count() == 1


def test_nightly_load_is_idempotent(loaded):
    warehouse, run_load = loaded
    rows_before = [bag(warehouse.table(spec).read()) for spec in TABLES]
    assert run_load().where("rows_added > 0 or rows_removed > 0").isEmpty()
    assert [bag(warehouse.table(spec).read()) for spec in TABLES] == rows_before


def test_refund_fact_has_foreign_key_to_purchase_fact(spark, tiny_dir, loaded):
    options = {
        "parent_table": "fact_purchased_items",
        "warehouse_dir": loaded[0].location,
    }
    assert collect_rows(run_foreign_key_dependents(spark, tiny_dir, **options)) == [
        ("fact_purchased_items", "fact_refunded_items", "order_id, product_id", 2, 1)
    ]


def test_rebuilt_warehouse_supports_reports_sql_and_external_readers(
    spark, messy_dir, tiny_dir, store
):
    for source_dir in (messy_dir, tiny_dir):
        run_build_warehouse(spark, source_dir, store.location)
    data_files = Path(store.table(schemas.FACT_SALES).manifest).read_text().splitlines()
    totals = duckdb.read_parquet(data_files).aggregate("count(*), sum(revenue_usd)")
    assert totals.fetchall() == [(3, 84)]

    reports_df = run_publish_warehouse_reports(
        spark, tiny_dir, warehouse_dir=store.location
    )
    assert dict(collect_rows(reports_df))["top_returned_products"] == 2

    new_session = spark.newSession()
    assert bag(run_query_warehouse_sql(new_session, store.location)) == bag(
        [
            (2023, 4, "lamp", 1, 20, 0, 0, 1, 1),
            (2024, 1, "lamp", 2, 64, 0, 0, 2, 2),
            (None, None, "mug", 0, 0, 1, 10, 0, 0),
        ]
    )
    assert collect_rows(
        new_session.sql("select count(*) from fact_returned_items")
    ) == [(5,)]


def test_star_schema_loaded_by_separate_jobs_preserves_billing_country(
    spark, tiny_dir, store
):
    for job in (
        dimensions.run_load_dim_user,
        dimensions.run_load_dim_product,
        run_load_fact_sales,
    ):
        job(spark, tiny_dir, store.location)
    country_sales_df = run_slice_sales(
        spark, store.location, by=["billing_country"], where={}
    )
    assert bag(country_sales_df) == bag([("FR", 2, 80, 8), ("DE", 1, 4, 2)])


def test_region_reports_merge_location_spelling_variants(spark, tmp_path, store):
    locations = [
        ("Évora", "Sul", "PT"),
        ("Évora\t", "Sul", "PT"),
        ("EVORA", " sul", "pt"),
        (" ",),
    ]
    tables = {
        schemas.USERS: [
            (n, None, None, None, *location) for n, location in enumerate(locations)
        ],
        schemas.ORDERS: [(n, "2021-03-02", n, None, None, 10, 1, 4) for n in range(4)],
    }
    source_dir = write_input_tables(tmp_path / "shop", tables)
    published_df = run_with_restarts(
        lambda: run_publish_region_reports(
            spark, source_dir, store.location, city_month="2021-03"
        )
    )
    non_null_values = [
        [value for value in row if value is not None]
        for row in collect_rows(published_df)
    ]
    assert bag(non_null_values) == bag(
        [
            ("region_sales_profit", "Sul", "PT", 30, 18),
            ("region_sales_profit", 10, 6),
            ("region_yearly_growth", "Sul", "PT", 2021, 30),
            ("region_yearly_growth", 2021, 10),
            ("daily_city_purchases", "Évora", date(2021, 3, 2), 3),
            ("daily_city_purchases", "", date(2021, 3, 2), 1),
            ("buyer_cities", "Évora"),
            ("buyer_cities", ""),
        ]
    )
