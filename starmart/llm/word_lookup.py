"""Sharded lookup of word lists in a table that is too large to broadcast.

Both the lists and the table are hash-partitioned by word. A list's words are packed into one row
per shard, which makes the shuffle much smaller and faster than using one row per word.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.llm.tasks import Columns, map_batches

_BYTES_PER_SHARD = 2**22


def look_up_words(word_lists: DataFrame, entries: DataFrame) -> DataFrame:
    """Replace the ``words`` of each ``block`` with ``found``, to be read by ``unpack_entries``.

    ``words`` is space-delimited. ``entries`` has one row per ``word`` and any number of numeric
    columns. Both DataFrames are read more than once, so they should be materialized first.
    """
    words = word_lists.select("words").union(entries.select("word"))
    (total_bytes,) = words.agg(F.sum(F.octet_length("words"))).first()
    shards = 1 + (total_bytes or 0) // _BYTES_PER_SHARD
    value_dtypes = entries.drop("word").dtypes
    requests = map_batches(
        word_lists.select("block", "words"),
        partial(_build_lookup_requests, shards=shards),
        "shard long, words string, place array<int>, block long",
    )
    sharded_entries = map_batches(
        entries,
        lambda batches: (
            [_assign_shards(batch["word"], shards), *batch.columns] for batch in batches
        ),
        f"shard long, {entries.schema.toNullable().toDDL()}",
    )
    schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in [("place", "int"), *value_dtypes]
    )
    results = (
        requests.groupBy("shard")
        .cogroup(sharded_entries.groupBy("shard"))
        .applyInArrow(_resolve_lookup_requests, f"block long, {schema}")
    )
    found = F.collect_list(F.struct(*results.drop("block").columns)).alias("found")
    return word_lists.drop("words").join(
        results.groupBy("block").agg(found), "block", "left"
    )


def unpack_entries(found: pa.ListArray) -> pa.Table:
    """Return one block's lookup entries in original word order. Unmatched words are all null."""
    shard_results = pa.RecordBatch.from_struct_array(found.flatten())
    entries = pa.table(
        [column.flatten() for column in shard_results.columns],
        shard_results.column_names,
    )
    return entries.sort_by("place").drop_columns("place")


def partition_words(words: pa.StringArray, values: np.ndarray, shards: int) -> Columns:
    """Return the id, space-delimited words and corresponding values of each non-empty shard."""
    shard_ids = _assign_shards(words, shards)
    order = np.argsort(shard_ids, kind="stable")
    counts = np.bincount(shard_ids)
    nonempty_shards = np.flatnonzero(counts)
    packed_words = pc.binary_join(
        arrays.to_list_array(words.take(order), counts[nonempty_shards]), " "
    )
    return (
        nonempty_shards,
        packed_words,
        arrays.to_list_array(values[order], counts[nonempty_shards]),
    )


def unpack_words(packed_words: pa.ChunkedArray) -> pa.ListArray:
    """Split each space-delimited row from ``partition_words`` into a list of words."""
    return pc.split_pattern(packed_words.combine_chunks().cast(pa.string()), " ")


def _assign_shards(words: pa.StringArray, shards: int) -> np.ndarray:
    return arrays.narrowed(arrays.hash_strings(words.cast(pa.string())) % shards)


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[Columns]:
    for batch in batches:
        for row, block in enumerate(batch["block"]):
            words, _ = arrays.split_words(
                batch["words"].slice(row, 1).cast(pa.string())
            )
            partitioned = partition_words(
                words, np.arange(len(words), dtype=np.int32), shards
            )
            yield *partitioned, pa.repeat(block, len(partitioned[0]))


def _resolve_lookup_requests(questions: pa.Table, entries: pa.Table) -> pa.Table:
    word_lists = unpack_words(questions["words"])
    words = word_lists.flatten()
    counts = word_lists.value_lengths().to_numpy()
    matches = entries.drop_columns(["shard", "word"]).take(
        pc.index_in(words, entries["word"])
    )
    results = questions.select(["block", "place"])
    for name, values in zip(matches.column_names, matches.columns):
        results = results.append_column(
            name, arrays.to_list_array(values.combine_chunks(), counts)
        )
    return results
