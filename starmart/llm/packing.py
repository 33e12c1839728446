"""Pack tokenized documents into fixed-capacity sequences.

Each document is split into full sequences and one shorter remainder. Spark counts the remainders
by length, column generation turns that histogram into packing patterns, and the remainders of
each length are ranked and assigned to the patterns' slots. Only the remainders are shuffled.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import tokenizing
from starmart.llm.arrays import (
    to_binary_array,
    counts_to_parent_indices,
    counts_to_local_indices,
)
from starmart.llm.corpus import deduplicate_by_id, sanitize_text
from starmart.llm.cutting_stock import Pattern, plan_patterns
from starmart.llm.tasks import Columns, in_small_batches, map_batches, iter_text_blocks
from starmart.operators.joins import lookup_join
from starmart.sinks.scratch import Scratch

CAPACITY = 1024
MAX_PADDING = 0.1
ID_BYTES = 4

_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids",
)
_SLOT_COLUMNS = ("length", "first_rank", "end_rank", "first_position", "per_sequence")


@in_small_batches
def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Return one row per document piece, with its position in a packed sequence.

    The columns are ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` (contiguous from 0), ``offset`` in that sequence, and ``ids``
    as little-endian unsigned 32-bit integers. Texts are never truncated: every token id,
    including the trailing ``end_id``, belongs to exactly one piece.

    Some length distributions pack poorly, such as one where most remainders fill 60% of a
    sequence. If a pattern's padding fraction would exceed ``max_padding``, its pieces are
    concatenated instead, which splits some of them again at sequence boundaries.

    Remainders of equal length are ranked by a hash of ``doc_id``; full sequences are numbered in
    input order. A null or empty text is encoded as just ``end_id``. Rows with a null ``doc_id``
    are dropped, and duplicate ids keep the greatest text. Other columns are ignored, and empty
    input returns no rows.
    """
    spark = documents.sparkSession
    encode = tokenizing.make_text_encoder(spark, tokenizer_file, end_id)
    texts = deduplicate_by_id(documents.select("doc_id", "text")).withColumn(
        "text", sanitize_text()
    )
    pieces = Scratch("pieces", compression="zstd").write(
        _split_into_pieces(texts, encode, capacity)
    )
    remainders = pieces.where(F.col("length") < capacity)
    demand = dict(remainders.groupBy("length").count().collect())
    slots, num_sequences = _build_slots(
        plan_patterns(demand, capacity), capacity, max_padding
    )
    ranked = _rank_pieces(remainders, demand, capacity)
    # Safe to broadcast: a plan has a few patterns per length, so capacity bounds the slot count.
    assigned = _assign_to_slots(
        ranked, F.broadcast(spark.createDataFrame(slots)), capacity
    )
    return assigned.union(
        _assign_full_sequence_ids(
            pieces.where(F.col("length") == capacity), num_sequences
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``doc_ids``, ``lengths`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    parts = F.struct("offset", "doc_id", "length", "ids")
    is_full = F.col("length") == capacity
    packed_sequences = (
        pieces.where(~is_full)
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(parts)))
    )
    full_sequences = pieces.where(is_full).select(
        "sequence_id", F.array(parts).alias("parts")
    )
    num_tokens = F.aggregate(
        "parts.length", F.lit(0).cast("long"), lambda acc, size: acc + size
    )
    pad_length = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(capacity - num_tokens)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length)
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return full_sequences.union(packed_sequences).select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.concat(ids, padding).alias("ids"),
    )


def _split_into_pieces(
    texts: DataFrame, encode: tokenizing.EncodeFn, capacity: int
) -> DataFrame:
    """Tokenize and split documents. ``nth`` numbers the full pieces per partition (``bucket``)."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        num_full_pieces = 0
        for other_columns, block in iter_text_blocks(batches, tokenizing.BLOCK_BYTES):
            ids, token_counts = encode(block)
            piece_counts = (token_counts + capacity - 1) // capacity
            doc_indices = counts_to_parent_indices(piece_counts)
            starts = capacity * counts_to_local_indices(piece_counts)
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            nth = num_full_pieces + np.cumsum(lengths == capacity)
            num_full_pieces = nth[-1]
            id_bytes = to_binary_array(ids.astype("<u4"), lengths)
            yield other_columns["doc_id"].take(
                doc_indices
            ), starts, lengths, token_counts[doc_indices], nth, id_bytes

    schema = (
        "doc_id long, start long, length long, doc_tokens long, nth long, ids binary"
    )
    return map_batches(texts, split_batches, schema).withColumn(
        "bucket", F.spark_partition_id()
    )


def _compute_bucket_offsets(pieces: DataFrame) -> DataFrame:
    """For each length and bucket, count that length's pieces in earlier buckets as ``before``."""
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    counts = pieces.groupBy("length", "bucket").count()
    return counts.select(
        "length", "bucket", (running_total - F.col("count")).alias("before")
    )


def _assign_full_sequence_ids(pieces: DataFrame, first_id: int) -> DataFrame:
    bucket_offsets = Scratch("bucket-starts").write(
        _compute_bucket_offsets(pieces).drop("length")
    )
    sequence_id = first_id + F.col("before") + F.col("nth") - 1
    return (
        lookup_join(pieces, bucket_offsets, "bucket")
        .withColumns({"sequence_id": sequence_id, "offset": F.lit(0).cast("long")})
        .select(*_PIECE_COLUMNS)
    )


def _rank_pieces(
    pieces: DataFrame, demand: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length.

    A length with ``n`` pieces is hashed into about ``sqrt(n)`` buckets, which limits both the
    window within a bucket and the window across buckets to about ``sqrt(n)`` rows.
    """
    bucket_counts = F.lit(
        [math.isqrt(demand.get(length, 0)) + 1 for length in range(capacity)]
    )
    bucket = F.pmod(
        F.xxhash64("doc_id"), F.get(bucket_counts, F.col("length").cast("int"))
    )
    pieces = pieces.withColumn("bucket", bucket)
    nth = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id"))
    return (
        pieces.withColumn("nth", nth)
        .join(_compute_bucket_offsets(pieces), ["length", "bucket"])
        .withColumn("rank", F.col("before") + F.col("nth") - 1)
    )


def _build_slots(
    plan: Mapping[Pattern, int], capacity: int, max_padding: float
) -> tuple[pa.Table, int]:
    """Return the slot table for a packing plan and the number of sequences it uses.

    A slot covers a contiguous range of ranks for one length, with ``per_sequence`` pieces in each
    sequence. Positions are global token offsets across all sequences.
    """
    slots = []
    next_rank = Counter()
    unpacked_counts = Counter()
    position = 0

    def add_slot(
        length: int, count: int, first_position: int, per_sequence: int
    ) -> None:
        slots.append(
            (
                length,
                next_rank[length],
                next_rank[length] + count,
                first_position,
                per_sequence,
            )
        )
        next_rank[length] += count

    for pattern, repeats in sorted(plan.items()):
        length_counts = Counter(pattern)
        if sum(pattern) < (1 - max_padding) * capacity:
            unpacked_counts.update(
                {length: count * repeats for length, count in length_counts.items()}
            )
            continue
        for length, count in length_counts.items():
            add_slot(
                length,
                count * repeats,
                position + sum(pattern[: pattern.index(length)]),
                count,
            )
        position += repeats * capacity
    for length, count in sorted(unpacked_counts.items()):
        add_slot(length, count, position, count)
        position += length * count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return (
        pa.table(dict(zip(_SLOT_COLUMNS, columns))),
        (position + capacity - 1) // capacity,
    )


def _assign_to_slots(ranked: DataFrame, slots: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece to its slot, splitting any piece that crosses a sequence boundary."""
    length = F.col("length")
    index_in_slot = F.col("rank") - F.col("first_rank")
    position = (
        F.col("first_position")
        + _integer_divide(index_in_slot, F.col("per_sequence")) * capacity
        + index_in_slot % F.col("per_sequence") * length
    )
    head_length = F.least(length, capacity - F.col("position") % capacity)
    parts = F.array(
        F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("size")),
        F.struct(head_length.alias("skipped"), (length - head_length).alias("size")),
    )
    skipped, size = F.col("skipped"), F.col("size")
    ids = F.substr(
        "ids", (ID_BYTES * skipped + 1).cast("int"), (ID_BYTES * size).cast("int")
    )
    return (
        ranked.join(slots, "length")
        .where((index_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .withColumn("position", position)
        .select("*", F.inline(parts))
        .where(size > 0)
        .withColumns(
            {
                "start": F.col("start") + skipped,
                "length": size,
                "sequence_id": _integer_divide(
                    F.col("position") + skipped, F.lit(capacity)
                ),
                "offset": (F.col("position") + skipped) % capacity,
                "ids": ids,
            }
        )
        .select(*_PIECE_COLUMNS)
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
