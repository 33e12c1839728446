"""Tests that the generic operators match brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from starmart.errors import IntegrityError
from starmart.operators.changes import apply_changes, diff
from starmart.operators.components import connected_components
from starmart.operators.frames import get_first_per_key, get_first_distinct_rows
from starmart.operators.joins import fan_out_join, find_hot_keys, lookup_join, skew_join
from starmart.operators.keys import (
    flag_orphans,
    filter_by_keys,
    require_primary_key,
    require_foreign_key,
)
from starmart.operators.numbering import add_consecutive_ids, add_surrogate_ids
from starmart.operators.pairs import count_co_occurrences
from starmart.operators.sizes import is_auto_broadcast, has_small_inputs
from starmart.operators.timeline import find_first_and_last_in_range, add_next_value
from starmart.session import temporary_settings
from starmart.sinks.scratch import cached
from tests.messy_shop import LARGEST_ID, SMALLEST_ID
from tests.support import (
    bag,
    create_dataframe,
    physical_plan,
    collect_rows,
    shuffled_columns,
    count_rows_per_partition,
)

SKEWED_KEYS = [1] * 6 + [None] * 3 + [2, 2, *range(3, 30)]


@pytest.fixture
def pick():
    return random.Random(7)


def generate_random_timestamp(rng):
    return datetime(2021, 3, 14) + timedelta(minutes=20 * rng.randrange(30))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key", [["a"], ["a", "b"]])
def test_skew_join_matches_regular_join(spark, large_table_plans, pick, key, how):
    random_rows = [
        (pick.choice(SKEWED_KEYS), pick.choice(["x", "", None])) for _ in range(90)
    ]
    df = create_dataframe(
        spark, "a int, b string", random_rows + [(1, "x"), (None, None)] * 15
    )
    lookup_df = create_dataframe(
        spark, "a bigint, b string", [(a, "x") for a in (1, 1, 2, 5, None, 2**40)]
    )
    lookup_df = lookup_df.select(*key, F.col("a").alias("found"))
    joined_df = skew_join(df, lookup_df, key, how)
    assert "_salt" in physical_plan(joined_df)
    assert bag(joined_df) == bag(df.join(lookup_df, key, how))


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_join_distributes_hot_key_across_partitions(
    spark, large_table_plans, hot_key
):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    df = spark.range(0, 60_000, numPartitions=64).select(key.alias("key"))
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.starmart.hotKeyRows": "1000",
    }
    with temporary_settings(spark, settings):
        joined_df = skew_join(df, spark.range(60_000).toDF("key"), "key", "left")
        partition_sizes = count_rows_per_partition(joined_df)
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 6_000


def test_find_hot_keys_returns_high_frequency_keys(spark, large_table_plans):
    df = create_dataframe(spark, "key int", [(key,) for key in SKEWED_KEYS])
    assert find_hot_keys(df, F.col("key")) == {1: 2, None: 1}


def test_skew_join_salts_more_than_a_thousand_hot_keys(spark, large_table_plans):
    df = spark.range(0, 1_200 * 20, numPartitions=2).select(
        (F.col("id") % 1_200).alias("key")
    )
    settings = {"spark.sql.shuffle.partitions": "600", "spark.starmart.hotKeyRows": "3"}
    with temporary_settings(spark, settings):
        assert find_hot_keys(df, F.col("key")) == dict.fromkeys(range(1_200), 2)
        partition_sizes = count_rows_per_partition(
            skew_join(df, spark.range(1_200).toDF("key"), "key")
        )
    assert sum(partition_sizes) == 24_000
    assert max(partition_sizes) < 4 * 24_000 / 600


@pytest.mark.parametrize(("limit", "is_broadcast"), [("5", True), ("4", False)])
def test_lookup_join_broadcasts_only_within_row_limit(
    spark, large_table_plans, limit, is_broadcast
):
    with temporary_settings(spark, {"spark.starmart.broadcastRows": limit}):
        joined_df = lookup_join(spark.range(9), spark.range(5), "id", "left_anti")
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
    assert bag(joined_df) == bag([(5,), (6,), (7,), (8,)])


def test_filter_by_keys_does_not_shuffle_static_table(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = filter_by_keys(
            create_dataframe(spark, "id bigint", [(3,), (3,), (None,)]),
            spark.range(999),
            "id",
        )
        plan_above_scan, _ = physical_plan(filtered_df).split("Range")
    assert "Exchange" not in plan_above_scan
    assert collect_rows(filtered_df) == [(3,)]


def test_size_estimation_does_not_unpersist_cached_dataframe(spark):
    with cached(spark.range(9)) as df:
        assert is_auto_broadcast(df) and not has_small_inputs(spark.range(10**9))
        assert df.storageLevel.useMemory


def test_skew_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_fan_out_join_handles_hot_keys_on_either_or_both_sides(
    spark, large_table_plans
):
    parent_keys = [1] * 5 + [2] * 5 + [3] + [4] * 5 + [5, 6] + [None] * 5
    child_keys = [1] * 3 + [2] + [3] * 3 + [5] + [9] * 4 + [None] * 5
    parent_df = create_dataframe(spark, "parent int, key int", enumerate(parent_keys))
    child_df = create_dataframe(
        spark, "key int, child int", [(key, None) for key in child_keys]
    )
    joined_df = fan_out_join(
        parent_df, child_df, "key", parent_id=["parent"], child_id=["child"]
    )
    assert bag(joined_df) == bag(parent_df.join(child_df, "key", "left"))


@pytest.mark.parametrize("partitions", [1, 5])
def test_consecutive_ids_follow_key_order_regardless_of_partitioning(
    spark, pick, partitions
):
    keys = {
        SMALLEST_ID,
        LARGEST_ID,
        *range(-3, 3),
        *range(2**16 - 2, 2**16 + 2),
        2**40 - 1,
        2**40,
    }
    keys |= {pick.randrange(SMALLEST_ID, LARGEST_ID) for _ in range(50)}
    df = create_dataframe(spark, "key bigint", [(key,) for key in keys]).repartition(
        partitions
    )
    result_df = add_consecutive_ids(df, "id", "key", after=2**40)
    assert sorted(collect_rows(result_df)) == list(enumerate(sorted(keys), 2**40 + 1))


def test_surrogate_ids_start_after_existing_ids_without_shuffling_payload(spark):
    df = create_dataframe(
        spark, "key int, payload string", [(-2, "a"), (5, "b"), (0, "c")]
    )
    result_df = add_surrogate_ids(df, "id", "key", 10)
    assert "payload" not in "".join(shuffled_columns(result_df))
    assert collect_rows(result_df) == [(11, -2, "a"), (17, 5, "b"), (12, 0, "c")]


def test_surrogate_ids_do_not_rescan_keys_for_block_offsets(spark):
    result_df = add_surrogate_ids(
        spark.range(9), "number", "id", keys_within=spark.range(77)
    )
    assert "Range (0, 77" not in physical_plan(result_df)
    assert sorted(collect_rows(result_df)) == [(key + 1, key) for key in range(9)]


def test_outlier_key_does_not_change_other_surrogate_ids(spark):
    def assign_ids(*keys):
        df = create_dataframe(spark, "key bigint", [(key,) for key in keys])
        return sorted(collect_rows(add_surrogate_ids(df, "id", "key")))

    assert assign_ids(3, 9, LARGEST_ID) == [*assign_ids(3, 9), (8, LARGEST_ID)]
    assert assign_ids(SMALLEST_ID, LARGEST_ID) == [(1, SMALLEST_ID), (2, LARGEST_ID)]


@pytest.mark.parametrize("limit", [0, 1, 7, 40, 500])
def test_get_first_distinct_rows_returns_smallest_keys(spark, pick, limit):
    keys = [pick.randrange(-20, 20) for _ in range(200)]
    df = create_dataframe(
        spark, "key int, text string", [(key, str(key)) for key in keys]
    )
    expected = [(key, str(key)) for key in sorted(set(keys))[:limit]]
    assert collect_rows(get_first_distinct_rows(df, "key", limit)) == expected


def test_get_first_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    result_df = get_first_per_key(df, ["key"], [F.desc("id")])
    post_shuffle_plan, pre_shuffle_plan = physical_plan(result_df).split("Exchange")
    assert (
        "WindowGroupLimit" in post_shuffle_plan
        and "WindowGroupLimit" in pre_shuffle_plan
    )
    assert bag(result_df) == bag([(98, 0), (99, 1)])


def test_applying_diff_reproduces_new_snapshot(spark):
    old_df = create_dataframe(
        spark,
        "key int, value int",
        [(None, 1), (1, None), (2, None), (3, 3), (4, None)],
    )
    new_df = create_dataframe(
        spark,
        "key int, value int",
        [(None, 2), (1, None), (2, 2), (3, None), (5, None)],
    )
    changes_df = diff(old_df, new_df, ["key"])
    assert bag(changes_df) == bag(
        [
            (None, 2, "update"),
            (2, 2, "update"),
            (3, None, "update"),
            (4, None, "delete"),
            (5, None, "insert"),
        ]
    )
    assert bag(apply_changes(old_df, changes_df, ["key"])) == bag(new_df)


@pytest.mark.parametrize("keys", [[(1, 1), (1, 1)], [(1, 1), (2, None)]])
def test_require_primary_key_rejects_duplicate_or_partially_null_keys(spark, keys):
    with pytest.raises(IntegrityError, match="pairs breaks its key"):
        require_primary_key(
            create_dataframe(spark, "a int, b int", keys), ["a", "b"], "pairs"
        )


def test_only_unmatched_non_null_keys_are_orphans(spark):
    child_df = create_dataframe(spark, "key int", [(1,), (2,), (None,)])
    parent_df = create_dataframe(spark, "key int", [(1,)])
    flagged_df = flag_orphans(child_df, parent_df, "key")
    assert bag(flagged_df) == bag([(1, False), (2, True), (None, False)])
    require_foreign_key(flagged_df.where("not is_orphan"), parent_df, "key", "children")
    with pytest.raises(IntegrityError, match="'key': 2"):
        require_foreign_key(child_df, parent_df, "key", "children")


@pytest.mark.parametrize("hot_key_rows", ["12", "100000"])
def test_add_next_value_handles_hour_boundaries_ties_and_duplicates(
    spark, pick, hot_key_rows
):
    events = sorted(
        (pick.choice([1, 1, 2, n]), generate_random_timestamp(pick), n, f"v{n}")
        for n in range(80)
    )
    expected = [
        (*event, next_event[3] if next_event and next_event[0] == event[0] else None)
        for event, next_event in zip(events, [*events[1:], None])
    ]
    input_rows = [*pick.sample(events, 80), *pick.choices(events, k=40)]
    df = create_dataframe(
        spark, "key int, at timestamp_ntz, id int, value string", input_rows
    )
    with temporary_settings(spark, {"spark.starmart.hotKeyRows": hot_key_rows}):
        assert bag(add_next_value(df, "key", ["at", "id"], "value")) == bag(expected)


@pytest.mark.parametrize("hot_key_rows", ["12", "100000"])
def test_finds_first_and_last_event_in_each_range(
    spark, large_table_plans, pick, hot_key_rows
):
    events = [
        (pick.choice(SKEWED_KEYS), generate_random_timestamp(pick), n)
        for n in range(150)
    ] + [(1, None, -1)]
    ranges = [
        (
            pick.choice(SKEWED_KEYS),
            generate_random_timestamp(pick),
            generate_random_timestamp(pick),
        )
        for _ in range(150)
    ]
    expected = []
    for key, start, end in ranges:
        events_in_range = [
            (ts, n)
            for k, ts, n in events
            if key and k == key and ts and start <= ts <= end
        ]
        if events_in_range:
            expected += [(key, start, end, "first", *min(events_in_range))]
            expected += [(key, start, end, "last", *max(events_in_range))]
    with temporary_settings(spark, {"spark.starmart.hotKeyRows": hot_key_rows}):
        result_df = find_first_and_last_in_range(
            create_dataframe(
                spark, "key int, start timestamp_ntz, end timestamp_ntz", ranges
            ),
            create_dataframe(spark, "key int, at timestamp_ntz, id int", events),
            by="key",
            bounds=("start", "end"),
            event_order=["at", "id"],
        )
    assert bag(result_df.select("key", "start", "end", "edge", "event.*")) == bag(
        expected
    )


def test_connected_components_handles_long_chains_hubs_and_isolated_nodes(spark, pick):
    shuffled_nodes = pick.sample(range(-100, 100), 200)
    sorted_nodes = list(range(1_000, 1_100))
    hub_edges = [(LARGEST_ID, spoke) for spoke in range(2_000, 2_050)]
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *zip(sorted_nodes, sorted_nodes[1:]),
        *hub_edges,
        *hub_edges,
    ]
    edges += [(5_000, 5_000), (5_001, None)]
    expected = [(node, -100) for node in range(-99, 100)] + [
        (node, 1_000) for node in sorted_nodes[1:]
    ]
    expected += [(node, 2_000) for node in [*range(2_001, 2_050), LARGEST_ID]]
    assert bag(
        connected_components(create_dataframe(spark, "a bigint, b bigint", edges))
    ) == bag(expected)


def test_co_occurrence_handles_block_boundaries_and_negative_ids(spark, pick):
    members = [None, SMALLEST_ID, -65, -64, -1, 0, 1, 31, 32, 63, 64, LARGEST_ID]
    rows = [(pick.choice(SKEWED_KEYS), pick.choice(members)) for _ in range(200)]
    expected = Counter()
    for key in set(SKEWED_KEYS) - {None}:
        basket = sorted({member for group, member in rows if group == key} - {None})
        expected.update(combinations_with_replacement(basket, 2))
    counts_df = count_co_occurrences(
        create_dataframe(spark, "basket int, member bigint", rows), "basket", "member"
    )
    assert {
        (a, b): group_count for a, b, group_count in collect_rows(counts_df)
    } == expected


def test_co_occurrence_splits_large_basket_with_sparse_ids(spark, large_table_plans):
    df = spark.range(200).select(
        F.lit(1).alias("basket"), (F.col("id") * 999).alias("member")
    )
    counts_df = count_co_occurrences(df, "basket", "member")
    assert "_cell" in physical_plan(counts_df)
    assert bag(counts_df.select("groups")) == {(1,): 200 * 201 // 2}
