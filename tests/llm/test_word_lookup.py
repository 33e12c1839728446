"""Tests that word lookups return entries in input order, regardless of shard count."""

from starmart.llm import word_lookup
from starmart.llm.word_lookup import unpack_entries, look_up_words


def test_lookup_returns_entries_in_order_across_shards(
    spark, large_table_plans, monkeypatch
):
    monkeypatch.setattr(word_lookup, "_BYTES_PER_SHARD", 1)
    counts = {f"wörd{i}": 2**40 + i for i in range(40)}
    word_lists = [
        [f"wörd{i}" for i in range(60, 20, -1)],
        [],
        ["wörd30", "x", "wörd30"],
    ]
    result_df = look_up_words(
        spark.createDataFrame(
            enumerate(map(" ".join, word_lists)), "block long, words string"
        ),
        spark.createDataFrame(counts.items(), "word string, count long"),
    )
    blocks = result_df.toArrow().sort_by("block")["found"].combine_chunks()
    actual = [
        unpack_entries(blocks.slice(i, 1))["count"].to_pylist()
        for i in range(len(blocks))
    ]
    assert actual == [[counts.get(word) for word in words] for words in word_lists]
