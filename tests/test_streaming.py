"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.schemas import ITEMS, ORDERS, PAGEVIEWS, REFUNDS, SESSIONS, USERS
from starmart.streaming.pageviews import (
    run_stream_pageview_ingest,
    run_stream_session_summaries,
)
from starmart.streaming.runner import first_arrivals
from starmart.streaming.totals import (
    run_stream_product_returns,
    run_stream_region_revenue,
)
from tests.messy_shop import generate_messy_shop
from tests.support import (
    create_arrow_table,
    bag,
    physical_plan,
    run_with_restarts,
    write_input_tables,
    written_plans,
)

SHOP = generate_messy_shop(seed=1)

parametrize_after_commit = pytest.mark.parametrize("after_commit", [False, True])


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox):
    file_numbers = count()

    def write_file(spec, rows):
        table_dir = inbox / spec.name
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(spec.schema, rows),
            table_dir / f"{next(file_numbers)}.parquet",
        )

    return write_file


@parametrize_after_commit
def test_each_pageview_is_stored_exactly_once(
    spark, messy_dir, inbox, deliver, store, after_commit
):
    for batch in (SHOP[PAGEVIEWS][::2], SHOP[PAGEVIEWS][1::2]):
        deliver(PAGEVIEWS, batch)
        counts_df = run_with_restarts(
            lambda: run_stream_pageview_ingest(spark, inbox, messy_dir, store.location),
            after_commit=after_commit,
        )
    valid_session_ids = {None, *[session[0] for session in SHOP[SESSIONS]]}
    loaded = {view for view in SHOP[PAGEVIEWS] if view[2] in valid_session_ids}
    orphans = set(SHOP[PAGEVIEWS]) - loaded
    assert bag(store.table(PAGEVIEWS).read()) == bag(loaded)
    assert bag(store.table("quarantined_pageviews").read()) == bag(orphans)
    loaded_counts, orphan_counts = (
        Counter(ts and ts.date() for _, ts, *_ in views) for views in (loaded, orphans)
    )
    assert bag(counts_df) == bag(
        (day, loaded_counts[day], orphan_counts[day])
        for day in loaded_counts | orphan_counts
    )


@parametrize_after_commit
def test_session_summaries_handle_late_and_duplicate_pageviews(
    spark, inbox, deliver, store, after_commit
):
    for offset in range(3):
        deliver(PAGEVIEWS, SHOP[PAGEVIEWS][offset::3])
    summaries_df = run_with_restarts(
        lambda: run_stream_session_summaries(
            spark, inbox, store.location, files_per_batch=1
        ),
        after_commit=after_commit,
    )
    views_by_session = defaultdict(set)
    for view_id, ts, session_id, url in SHOP[PAGEVIEWS]:
        if None not in (ts, session_id, url):
            views_by_session[session_id].add((ts, view_id, url))
    assert bag(summaries_df) == bag(
        (
            session_id,
            len(views),
            min(views)[0],
            max(views)[0],
            min(views)[2],
            max(views)[2],
        )
        for session_id, views in views_by_session.items()
    )


@parametrize_after_commit
def test_region_revenue_counts_each_order_exactly_once(
    spark, tmp_path, inbox, deliver, store, after_commit
):
    users = [(1, *[None] * 5, "North"), (1, *[None] * 5, "North"), (2,)]
    source_dir = write_input_tables(tmp_path / "shop", {USERS: users})
    deliver(
        ORDERS,
        [(1, "2024-02-01", 1, None, None, "10", 1, None), (2, None, 2), (3, None, 404)],
    )
    deliver(ORDERS, [(4, "2024-02-29", 1, None, None, "5", 1, "2"), (5, None, 2), (6,)])
    deliver(ORDERS, [(7, "2021-01-01", 1, None, None, "-1", 1, "1")])
    totals_df = run_with_restarts(
        lambda: run_stream_region_revenue(
            spark, inbox, source_dir, store.location, files_per_batch=1
        ),
        after_commit=after_commit,
    )
    assert bag(totals_df) == bag(
        [
            ("2024-02", "North", 2, 15, 3),
            ("2021-01", "North", 1, -1, -2),
            (None, None, 2, None, None),
        ]
    )


@parametrize_after_commit
def test_refund_matches_late_arriving_item_and_counts_once(
    spark, inbox, deliver, store, after_commit
):
    def ingest_and_get_totals(items, refunded_ids):
        deliver(ITEMS, items)
        deliver(
            REFUNDS,
            [
                (i, None, None, None, 3, item_id)
                for i, item_id in enumerate(refunded_ids)
            ],
        )
        return bag(
            run_with_restarts(
                lambda: run_stream_product_returns(spark, inbox, store.location),
                after_commit=after_commit,
            )
        )

    early_items = [(1, None, 7, "2.50"), (2, None, 7, "4.00"), (5, None, 8, "9.00")]
    assert ingest_and_get_totals(early_items, [1, 1, 3, 4, None, 404]) == bag(
        [(7, 1, Decimal("2.50"))]
    )
    late_items = [(3, None, 7, None), (4, None, None, None)]
    assert ingest_and_get_totals(late_items, [1, 2]) == bag(
        [(7, 3, Decimal("6.50")), (None, 1, None)]
    )


def test_partial_deduplication_runs_before_shuffle(spark):
    key = F.when(F.col("id") > 5, 2**62).when(F.col("id") > 2, F.col("id") + 2**62)
    deduplicated_df = first_arrivals(
        spark.range(30_000).select(key.alias("key")), "key"
    )
    assert "MapInArrow" in physical_plan(deduplicated_df).split("Exchange")[1]
    assert bag(deduplicated_df) == bag(
        [(None,), *[(2**62 + offset,) for offset in (0, 3, 4, 5)]]
    )


def test_stream_without_input_files_returns_empty_table(spark, inbox, store):
    (inbox / PAGEVIEWS.name).mkdir(parents=True)
    assert run_stream_session_summaries(spark, inbox, store.location).isEmpty()


def test_ingest_packs_adjacent_ids_into_one_state_row(
    spark, tmp_path, inbox, deliver, store
):
    source_dir = write_input_tables(tmp_path / "shop", {SESSIONS: [(-1,)]})
    views = [(i, None, i % 2 - 1, "/") for i in range(-64, 128)] + [
        (None, None, None, "/")
    ]
    deliver(PAGEVIEWS, views * 2)
    deliver(PAGEVIEWS, views)
    counts_df = run_stream_pageview_ingest(
        spark, inbox, source_dir, store.location, files_per_batch=1
    )
    assert bag(counts_df) == bag([(None, 97, 96)])
    assert store.folder("_streams").table("pageview_ingest_ids").read().count() == 4


def test_session_summaries_merge_only_changes_without_state_store(
    spark, inbox, deliver, store
):
    def ingest_and_summarize(views):
        deliver(
            PAGEVIEWS,
            [(n, "2024-01-01", session_id, f"/{n}") for n, session_id in views],
        )
        with written_plans(
            lambda df: "landing_url" in df.columns and df.count()
        ) as merged_counts:
            summaries_df = run_stream_session_summaries(spark, inbox, store.location)
        return bag(summaries_df.drop("started_at", "ended_at")), sum(merged_counts)

    ingest_and_summarize([(5, 1), (6, 2), (7, 3)])
    expected = bag([(1, 2, "/4", "/5"), (2, 1, "/6", "/6"), (3, 2, "/7", "/8")])
    assert ingest_and_summarize([(4, 1), (6, 2), (8, 3)]) == (expected, 2)
    assert ingest_and_summarize([(4, 1)]) == (expected, 0)
    assert not Path(store.location, "_streams/session_summaries/state").exists()
