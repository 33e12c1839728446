"""Tests that ID bitmaps match set semantics and avoid shuffling full rows."""

import pytest

from starmart.errors import IntegrityError
from starmart.operators import id_sets
from starmart.operators.changes import count_id_differences
from starmart.operators.keys import require_stable_ids
from starmart.schemas import PAGEVIEWS
from starmart.warehouse.pages import viewed_pages
from tests.support import bag, create_dataframe, physical_plan, collect_rows

IDS = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 200, 2**63 - 1]


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("large_table_plans")


def ids(spark, values):
    return create_dataframe(spark, "id bigint", [(value,) for value in values])


def test_deduplicate_rows_removes_only_exact_duplicates(spark, either_plan):
    rows = [(n, text) for n in [*IDS, None] for text in ("a", "a", "A", None)] + [
        (1, "a")
    ] * 200
    deduplicated_df = id_sets.deduplicate_rows(
        create_dataframe(spark, "id bigint, text string", rows), "id"
    )
    assert bag(deduplicated_df) == bag(set(rows))


@pytest.mark.parametrize("outside", [id_sets.outside_set, id_sets.few_outside_set])
def test_bitmap_anti_join_returns_unmatched_rows(spark, either_plan, outside):
    bitmap = id_sets.build_id_bitmap(ids(spark, [*IDS[::2], 7]), "id")
    unmatched_df = outside(ids(spark, [*IDS, None]), "id", bitmap)
    assert bag(unmatched_df) == bag((n,) for n in [*IDS[1::2], None])


def test_added_and_removed_ids_are_counted(spark):
    assert collect_rows(
        count_id_differences(ids(spark, IDS[:6]), ids(spark, IDS[2:]), "id")
    ) == [(8, 4, 2)]
    assert collect_rows(count_id_differences(ids(spark, []), ids(spark, []), "id")) == [
        (0, 0, 0)
    ]


def test_require_stable_ids_rejects_remapped_natural_keys(spark):
    old_rows = [(1, IDS[0]), (2, 10), (3, 11)]

    def validate(new_rows):
        snapshots = [
            create_dataframe(spark, "id bigint, key bigint", rows)
            for rows in (old_rows, new_rows)
        ]
        require_stable_ids(*snapshots, "id", "key", "pages")

    validate([*old_rows, (4, IDS[-1])])
    swapped_rows = [old_rows[0], (2, 11), (3, 10)]
    remapped_rows = [*old_rows[:2], (3, 75)]
    for invalid_rows in (
        swapped_rows,
        remapped_rows,
        [*old_rows, (4, 10)],
        [*old_rows, (3, 12)],
    ):
        with pytest.raises(IntegrityError):
            validate(invalid_rows)


def test_existing_pages_are_filtered_out_before_full_row_shuffle(spark, store):
    columns = ["id", "null::timestamp_ntz", "null::bigint", "string(id)"]
    df = spark.range(99).selectExpr(*columns).toDF(*PAGEVIEWS.columns)
    views_df = store.table("views").replace(df)
    new_pages_df = viewed_pages(
        views_df, views_df, views_df.where("website_pageview_id != 70")
    )
    _, pre_shuffle_plan = physical_plan(new_pages_df).split(
        "Exchange hashpartitioning", 1
    )
    assert "BroadcastHashJoin [id_word" in pre_shuffle_plan
    assert collect_rows(new_pages_df) == [(70, "70", None, None)]
