"""Tests that jobs grouping by high-cardinality keys scale by task count rather than task size."""

import re

import pytest

from starmart.models import recommender
from starmart.plans.build import run_build_warehouse
from starmart.plans.consolidate import run_consolidate_sources
from starmart.quality.key_checks import run_check_foreign_keys
from starmart.quality.repairs import run_delete_orphan_pageviews
from starmart.schemas import PAGEVIEWS, SESSIONS
from starmart.session import temporary_settings
from starmart.warehouse.sql_access import run_query_warehouse_sql
from tests.support import physical_plan, collect_rows, write_input_tables, written_plans

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
TASK_BYTES = 30_000
PAGEVIEW_COUNT = 6_000


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    views = [(i, None, i // 2, "/") for i in range(PAGEVIEW_COUNT)]
    tables = {
        PAGEVIEWS: views + views[:9],
        SESSIONS: [(i,) for i in range(1, PAGEVIEW_COUNT // 2)],
    }
    return write_input_tables(tmp_path_factory.mktemp("busy"), tables)


def run_and_check_partitioning(spark, job, shuffle_key):
    """Run a job and return its rows, checking that scans and shuffles are partitioned by size.

    Only shuffles on ``shuffle_key`` are checked.
    """
    original_settings = [
        spark.conf.get(name)
        for name in (SHUFFLE_PARTITIONS_KEY, MAX_PARTITION_BYTES_KEY)
    ]

    def get_partitioning(df):
        matches = re.findall(
            rf"hashpartitioning\({shuffle_key}#[^)]*, (\d+)\)", physical_plan(df)
        )
        return [
            (int(partitions), spark.conf.get(MAX_PARTITION_BYTES_KEY))
            for partitions in matches
        ]

    overrides = {"spark.starmart.taskBytes": str(TASK_BYTES)}
    with temporary_settings(spark, overrides), written_plans(get_partitioning) as plans:
        rows = collect_rows(job())
    shuffles = [shuffle for plan in plans for shuffle in plan]
    assert {split_bytes for _, split_bytes in shuffles} == {str(TASK_BYTES)}
    assert min(partitions for partitions, _ in shuffles) > int(original_settings[0])
    assert [
        spark.conf.get(name)
        for name in (SHUFFLE_PARTITIONS_KEY, MAX_PARTITION_BYTES_KEY)
    ] == original_settings
    return rows


def test_foreign_key_check_limits_task_size(spark, busy_dir):
    rows = run_and_check_partitioning(
        spark, lambda: run_check_foreign_keys(spark, busy_dir), "website_session_id"
    )
    assert ("pageview_session", PAGEVIEW_COUNT + 9, 0, 4) in rows


def test_warehouse_build_limits_task_size(spark, busy_dir):
    rows = run_and_check_partitioning(
        spark, lambda: run_build_warehouse(spark, busy_dir), "website_pageview_id"
    )
    assert ("dim_landing_page", PAGEVIEW_COUNT - 2, None, None) in rows


def test_recommender_scales_tasks_with_candidates_without_broadcasting_purchases(spark):
    num_cores = spark.sparkContext.defaultParallelism
    purchases_df = spark.range(1000).selectExpr("id as user_id", "id % 7 as product_id")
    plan = physical_plan(recommender.recommend_products(purchases_df, 1000 * num_cores))
    assert not re.search(r"BroadcastHashJoin \[user_id", plan)
    (num_tasks,) = re.findall(r"hashpartitioning\(user_id#[^)]*, (\d+)\)", plan)
    assert int(num_tasks) > 4 * num_cores


def test_sales_join_to_page_dimension_uses_session_id_bitmaps(spark, tiny_dir, store):
    run_build_warehouse(spark, tiny_dir, store.location)
    plan = physical_plan(run_query_warehouse_sql(spark, store.location))
    assert not re.search(r"Aggregate\(keys=\[website_session_id#\w+\]", plan)


def test_source_consolidation_limits_task_size(spark, busy_dir):
    rows = run_and_check_partitioning(
        spark, lambda: run_consolidate_sources(spark, busy_dir), "id_word"
    )
    assert (PAGEVIEWS.name, PAGEVIEW_COUNT + 9, PAGEVIEW_COUNT, 9) in rows


def test_orphan_deletion_limits_task_size(spark, busy_dir):
    rows = run_and_check_partitioning(
        spark, lambda: run_delete_orphan_pageviews(spark, busy_dir), "id_word"
    )
    assert sorted(row[0] for row in rows) == list(range(2, PAGEVIEW_COUNT))
