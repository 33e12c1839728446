"""Tests that filtering by id splits a corpus exactly and shuffles text only when necessary."""

import pytest

from starmart.llm.corpus import filter_documents_by_id, exclude_documents_by_id
from starmart.session import temporary_settings
from tests.support import bag, create_dataframe, shuffled_columns

IDS = [None, -(2**63), 2**63 - 1, 2**40, *range(-130, 130), 5, 5]


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_filter_and_exclude_by_id_are_complementary(
    spark, large_table_plans, pick, broadcast_rows
):
    rows = [(doc_id, "w", "b", "r") for doc_id in IDS]
    docs = create_dataframe(
        spark, "doc_id long, word string, bits string, row string", rows
    )
    selected_ids = [
        2**63 - 1,
        -65,
        -64,
        -1,
        5,
        63,
        *pick.choices(range(-100, 300), k=150),
    ]
    ids_df = create_dataframe(
        spark,
        "doc_id long, word string",
        [(doc_id,) for doc_id in [None, *selected_ids]],
    )
    with temporary_settings(spark, {"spark.starmart.broadcastRows": broadcast_rows}):
        matched_df = filter_documents_by_id(docs, ids_df)
        unmatched_df = exclude_documents_by_id(docs, ids_df)
    assert bag(matched_df) == bag(row for row in rows if row[0] in selected_ids)
    assert bag(unmatched_df) == bag(row for row in rows if row[0] not in selected_ids)


def test_text_is_not_shuffled_when_ids_exceed_broadcast_limit(spark, large_table_plans):
    docs = spark.range(6_400).selectExpr("id as doc_id", "hex(id) as text")
    with temporary_settings(spark, {"spark.starmart.broadcastRows": "100"}):
        remaining_df = exclude_documents_by_id(docs, docs.where("doc_id % 2 = 0"))
    assert not shuffled_columns(remaining_df)
    assert remaining_df.count() == 3_200
