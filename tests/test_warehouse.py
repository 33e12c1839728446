"""Tests for load, repair and migration side effects: auxiliary tables, validation and reruns."""

from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import PySparkException

from starmart import schemas
from starmart.errors import IntegrityError
from starmart.ingest.session_sheets import (
    run_append_session_batches,
    run_retype_session_keys,
)
from starmart.ingest.user_extracts import run_load_user_history, run_upsert_dim_user
from starmart.quality.repairs import (
    backfill_order_sessions,
    run_delete_orphan_pageviews,
)
from starmart.schemas import ITEMS, ORDERS, PAGEVIEWS, PRODUCTS, REFUNDS, SESSIONS
from starmart.session import temporary_settings
from starmart.warehouse import dimensions, item_facts, migrations, pages
from starmart.warehouse.refresh import run_refresh_sales_incrementally
from starmart.warehouse.wide_view import run_order_wide_view
from tests.support import (
    bag,
    create_dataframe,
    collect_rows,
    run_with_restarts,
    shuffled_columns,
    count_rows_per_partition,
    write_input_tables,
    written_plans,
)

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LEGACY_PURCHASES_SCHEMA = (
    "order_id int, product_id string, items_purchased int, order_date date"
)


@pytest.fixture
def load(spark, tmp_path, store):
    """Return a helper that runs a job on the given source rows, reusing one store across calls."""
    run_ids = count()

    def run_job(job, tables, **options):
        source_dir = write_input_tables(tmp_path / f"shop{next(run_ids)}", tables)
        return job(spark, source_dir, store.location, **options)

    return run_job


def read_stored_rows(store, table_name, *columns):
    return bag(store.table(table_name).read().select(*columns or "*"))


def test_deleting_orphan_pageviews_records_their_session_ids(load, store):
    tables = {
        PAGEVIEWS: [(1, None, 7), (2, None, 8), (3, None, 8), (4,)],
        SESSIONS: [(7,)],
    }
    for _ in range(2):
        load(run_delete_orphan_pageviews, tables)
    assert read_stored_rows(store, PAGEVIEWS, "website_pageview_id") == bag(
        [(1,), (4,)]
    )
    assert read_stored_rows(store, "orphan_session_ids") == bag([(8,)])


def test_backfill_adds_session_column_and_writes_audit_tables(spark, store):
    orders = create_dataframe(spark, ORDERS, [(1, None, 10), (2, None, 11), (3,)])
    store.table(ORDERS).replace(orders.drop("website_session_id"))
    sessions = create_dataframe(
        spark, SESSIONS, [(7, "2020-01-01", 10), (3, "2030-01-01", 10), (1,)]
    )
    updated_df = backfill_order_sessions(store, sessions)
    assert updated_df.schema == ORDERS.schema
    assert dict(collect_rows(updated_df.select("order_id", schemas.SESSION_ID))) == {
        1: 3,
        2: None,
        3: None,
    }
    assert read_stored_rows(store, "backfill_audit", "unlinked_orders") == bag([(3,)])
    assert read_stored_rows(store, "unlinked_buyers") == bag([(11,), (None,)])


def test_overlapping_dim_date_loads_insert_only_missing_dates(load, store):
    load(dimensions.run_load_dim_date, {ORDERS: [(1, "2021-01-03"), (2, "2021-01-04")]})
    dim_date = load(
        dimensions.run_load_dim_date, {ORDERS: [(2, "2021-01-04"), (3, "2024-12-30")]}
    )
    assert bag(dim_date.select("week")) == bag([(0,), (1,), (53,)])
    assert read_stored_rows(store, "load_counts", "table_version", "row_count") == bag(
        [(1, 2), (2, 3)]
    )


@pytest.mark.parametrize(
    ("until", "days"), [(date(2024, 3, 2), 4), (date(2024, 1, 1), 2)]
)
def test_until_extends_but_never_truncates_calendar(load, until, days):
    orders = [(1, "2024-02-28"), (2, "2024-02-29")]
    assert (
        load(dimensions.run_build_calendar, {ORDERS: orders}, until=until).count()
        == days
    )


def test_duplicate_product_id_with_conflicting_names_fails_load(load, store):
    with pytest.raises(IntegrityError, match="duplicate"):
        load(dimensions.run_load_dim_product, {PRODUCTS: [(1, "lamp"), (1, "mug")]})
    assert not store.table(schemas.DIM_PRODUCT).exists()


def test_dim_user_includes_billing_columns_when_requested(load, store):
    tables = {schemas.USERS: [(1, None, None, None, " Town ", "", "North")]}
    dim_user = load(dimensions.run_load_dim_user, tables, with_billing=True)
    assert collect_rows(dim_user) == [(1, None, None, None, "Town", None, "North")]
    assert read_stored_rows(store, "clean_users") == bag(dim_user)


def test_incremental_pageview_load_assigns_new_ids_and_preserves_existing_ids(load):
    initial_rows = collect_rows(
        load(pages.run_load_dim_landing_page, {PAGEVIEWS: [(5, None, None, "/")]})
    )
    pageviews = [(pageview_id, None, None, "/") for pageview_id in (4, 5, 6)]
    reloaded_rows = sorted(
        collect_rows(load(pages.run_load_dim_landing_page, {PAGEVIEWS: pageviews}))
    )
    assert reloaded_rows[:1] == initial_rows
    assert len({row[0] for row in reloaded_rows}) == 3


def test_late_arriving_pageview_updates_landing_page_and_preserves_surrogate_key(load):
    tables = {SESSIONS: [(7,), (3,)], PAGEVIEWS: [(1, "2024-01-02", 7, "/second")]}
    (initial_row,) = collect_rows(load(pages.run_load_session_landing_pages, tables))
    tables[PAGEVIEWS] += [(2, "2024-01-01", 7, "/first"), (3, None, 3, "/other")]
    reloaded_df = load(pages.run_load_session_landing_pages, tables)
    updated_row, inserted_row = sorted(
        collect_rows(reloaded_df.select("landing_page_id", "pageview_url"))
    )
    assert updated_row == (initial_row[0], "/first")
    assert inserted_row[0] > initial_row[0] and inserted_row[1] == "/other"


def test_items_without_order_or_product_are_rejected(load, store):
    items = [(1, 9, 5), (2, 9, 5), (3, 9, None), (4, 404, 5), (5,)]
    fact_df = load(
        item_facts.run_load_fact_purchased_items, {ORDERS: [(9,)], ITEMS: items}
    )
    assert collect_rows(fact_df) == [(9, 5, None, 2, None, None)]
    assert read_stored_rows(store, "purchase_load_audit") == bag([(5, 3, 3)])
    assert read_stored_rows(store, "rejected_items", "order_item_id", "problem") == bag(
        [(3, "no_product"), (4, "no_order"), (5, "no_order")]
    )


def test_refund_is_rejected_until_matching_purchase_arrives(load, store):
    tables = {
        REFUNDS: [(1, None, 9, 5), (2, None, 9, 6)],
        ORDERS: [(9,)],
        ITEMS: [(1, 9, 6)],
    }
    load(item_facts.run_load_fact_refunded_items, tables)
    assert read_stored_rows(store, "rejected_refunds", "order_item_refund_id") == bag(
        [(1,)]
    )
    fact_df = load(
        item_facts.run_load_fact_refunded_items,
        {**tables, ITEMS: [(1, 9, 6), (2, 9, 5)]},
    )
    assert [row[1] for row in sorted(collect_rows(fact_df))] == [2, 1]
    assert not read_stored_rows(store, "rejected_refunds")


def test_refresh_applies_inserts_updates_and_deletes_idempotently(load):
    old_date, new_date = "2024-05-01", "2024-06-01"
    tables = {
        ORDERS: [(1, old_date, 10), (2, new_date, 10)],
        ITEMS: [
            (1, 1, 5, 2, 1, old_date),
            (2, 1, 5, 3, None, new_date),
            (3, 1, 6, 4, 1, old_date),
            (4, 2),
        ],
        REFUNDS: [(1, None, None, None, 1, 3)],
    }
    assert bag(load(run_refresh_sales_incrementally, tables)) == bag(
        [
            (date(2024, 5, 1), 5, 10, None, 2, 5, 1, "update"),
            (date(2024, 5, 1), 6, 10, None, None, None, None, "delete"),
            (date(2024, 6, 1), None, 10, None, 1, None, None, "insert"),
        ]
    )
    assert load(run_refresh_sales_incrementally, tables).isEmpty()


def test_interrupted_rebuild_preserves_all_rows(spark, store):
    legacy_df = create_dataframe(
        spark, LEGACY_PURCHASES_SCHEMA, [(1, "5", 2, "2021-03-14"), (1, "6", 1, None)]
    )
    store.table("fact_purchased_items").replace(legacy_df)
    rebuilt_df = run_with_restarts(
        lambda: migrations.run_rebuild_purchase_fact(spark, store.location)
    )
    assert rebuilt_df.schema == schemas.FACT_PURCHASED_ITEMS.schema
    assert bag(rebuilt_df) == bag(
        [(1, 5, None, 2, None, datetime(2021, 3, 14)), (1, 6, None, 1, None, None)]
    )


@pytest.mark.parametrize(
    ("rows", "error", "message"),
    [
        ([(1, "5"), (1, "05")], IntegrityError, "duplicate"),
        ([(1, None)], IntegrityError, "null"),
        ([(1, "five")], PySparkException, "product_id cannot hold five"),
    ],
)
def test_rebuild_with_invalid_rows_fails_and_leaves_table_unchanged(
    spark, store, rows, error, message
):
    legacy_df = store.table("fact_purchased_items").replace(
        create_dataframe(spark, LEGACY_PURCHASES_SCHEMA, rows)
    )
    with pytest.raises(error, match=message):
        migrations.run_rebuild_purchase_fact(spark, store.location)
    assert read_stored_rows(store, "fact_purchased_items") == bag(legacy_df)


def test_session_append_loads_only_valid_batches_and_is_idempotent(load, store):
    import_rows = [(1, "good", " 02 ", None, "9"), (2, "bad", "3"), (3, "bad", "01")]
    tables = {SESSIONS: [(1,)], schemas.SESSION_IMPORTS: import_rows}
    audit_df = load(run_append_session_batches, tables)
    assert bag(audit_df) == bag(
        [("good", 1, 0, "appended", 1), ("bad", 2, 1, "rejected", 0)]
    )
    load(run_append_session_batches, tables)
    assert read_stored_rows(store, SESSIONS, "website_session_id", "user_id") == bag(
        [(1, None), (2, 9)]
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_session_append_audit_is_accurate_after_restart(load, store, after_commit):
    tables = {
        SESSIONS: [(1,)],
        schemas.SESSION_IMPORTS: [(1, "good", "2"), (2, "bad", "1")],
    }
    audit_df = run_with_restarts(
        lambda: load(run_append_session_batches, tables), after_commit=after_commit
    )
    assert bag(audit_df) == bag(
        [("good", 1, 0, "appended", 1), ("bad", 1, 1, "rejected", 0)]
    )
    assert read_stored_rows(store, "session_sheet_verdicts", *audit_df.columns) == bag(
        audit_df
    )
    assert read_stored_rows(store, SESSIONS, "website_session_id") == bag([(1,), (2,)])


def test_dim_landing_page_load_shuffles_full_pageview_rows_once(spark, messy_dir):
    with temporary_settings(spark, NO_AUTO_BROADCAST), written_plans(
        shuffled_columns
    ) as plans:
        pages.run_load_dim_landing_page(spark, messy_dir)
    assert (
        sum("pageview_url" in columns for shuffles in plans for columns in shuffles)
        == 1
    )


def test_single_day_refresh_prunes_fact_partitions_and_pushes_down_date_filter(
    spark, load
):
    orders = [(1, "2021-05-01", 10), (2, "2024-06-01", 10)]
    tables = {
        ORDERS: orders,
        ITEMS: [(order_id, order_id, 5, 2, 1, day) for order_id, day, _ in orders],
    }
    with temporary_settings(spark, NO_AUTO_BROADCAST), written_plans() as plans:
        load(run_refresh_sales_incrementally, tables)
    (fact_scan,) = [
        line
        for line in plans[-1].splitlines()
        if "FileScan" in line and "units" in line
    ]
    assert "= 2024)]" in fact_scan.split("PartitionFilters")[1]
    assert "EqualTo(date,2024-06-01)" in fact_scan


def test_wide_view_distributes_skewed_session_across_partitions(spark, tmp_path):
    tables = {
        schemas.USERS: [(1,)],
        PRODUCTS: [(1,)],
        SESSIONS: [(1,)],
        ORDERS: [(order_id, "2024-01-01", 1, 1, 1) for order_id in range(1_500)],
        PAGEVIEWS: [(pageview_id, None, 1, "/") for pageview_id in range(1_500)],
    }
    with temporary_settings(
        spark, NO_AUTO_BROADCAST | {"spark.sql.shuffle.partitions": "8"}
    ):
        partition_sizes = count_rows_per_partition(
            run_order_wide_view(spark, write_input_tables(tmp_path, tables))
        )
    assert sum(partition_sizes) == 1_500**2
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 8


def test_retype_session_keys_writes_only_castable_batches(load, store):
    import_rows = [
        (1, "good", " 02 "),
        (2, "good", ""),
        (3, "bad", "3"),
        (4, "bad", "12.0"),
    ]
    load(run_retype_session_keys, {schemas.SESSION_IMPORTS: import_rows})
    assert read_stored_rows(
        store, "retyped_session_imports", "website_session_id"
    ) == bag([(2,), (None,)])
    assert read_stored_rows(store, "refused_sheets") == bag([("bad", 1)])


def test_current_user_history_records_match_upserted_dimension(spark, messy_dir, store):
    dim_user = run_upsert_dim_user(spark, messy_dir, store.location).drop("outcome")
    current_df = run_load_user_history(spark, messy_dir).where("valid_to is null")
    assert bag(current_df.select(*dim_user.columns)) == bag(dim_user)
    assert set(read_stored_rows(store, "keyless_user_extracts", "user_id")) == {(None,)}
    assert collect_rows(
        migrations.run_compact_table(spark, store.location, "dim_user")
    ) == [("dim_user", dim_user.count())]
