"""Distributed row id generation without a central counter.

Ids depend only on the set of keys, not on input partitioning or ordering, so they are
deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.sinks.scratch import Scratch

# 64-bit keys are grouped hierarchically by prefix: a first-level prefix covers at most 2**16 keys,
# and each higher-level prefix covers at most 2**24 prefixes of the level below.
_PREFIX_SHIFTS = (16, 24)
# Blocks that are offset as a whole are never sorted, so they can be wider.
_MOVED_BLOCK_BITS = 20


def add_surrogate_ids(
    df: DataFrame,
    id_column: str,
    natural_key: str,
    after: int = 0,
    *,
    keys_within: DataFrame | None = None,
) -> DataFrame:
    """Prepend a column of unique surrogate ids greater than ``after``. The ids may have gaps.

    The unique integer ``natural_key`` is bucketed into blocks of adjacent values. Each block's used
    range is offset to directly follow the previous block's, so any 64-bit keys fit and ``df`` only
    needs a join to one narrow row per block. ``keys_within`` is a cheaper DataFrame containing a
    superset of the keys in ``df``; it is scanned once.
    """
    key = F.col(natural_key).cast("bigint")
    block_id = F.shiftright(key, _MOVED_BLOCK_BITS)
    grouped_by_block = (df if keys_within is None else keys_within).groupBy(
        block_id.alias("_at")
    )
    block_ranges = Scratch("id-spans").write(
        grouped_by_block.agg(
            F.min(key).alias("_low"), (F.max(key) - F.min(key) + 1).alias("_size")
        )
    )
    block_offsets = _add_row_offsets(block_ranges, _PREFIX_SHIFTS[1:]).select(
        "_at", "_low", "_before"
    )
    joined_df = lookup_join(
        df.withColumn("_at", block_id), block_offsets, "_at", count_like=block_ranges
    )
    surrogate_id = key - F.col("_low") + F.col("_before") + (after + 1)
    return joined_df.select(surrogate_id.alias(id_column), *df.columns)


def add_consecutive_ids(
    df: DataFrame, id_column: str, order_by: str, after: int = 0
) -> DataFrame:
    """Assign consecutive ids from ``after + 1``, ordered by a unique, non-null integer column.

    Rows are numbered within blocks of adjacent keys, and each block is offset by the row count
    of all preceding blocks. Keys are unique, so block size is bounded for any key distribution.
    """
    sized_df = df.withColumns(
        {"_at": F.col(order_by).cast("bigint"), "_size": F.lit(1)}
    )
    offsets_df = _add_row_offsets(sized_df, _PREFIX_SHIFTS)
    return offsets_df.select(
        (F.col("_before") + (after + 1)).alias(id_column), *df.columns
    )


def _add_row_offsets(df: DataFrame, shifts: Sequence[int]) -> DataFrame:
    """Add ``_before``, the exclusive prefix sum of ``_size`` ordered by ``_at``."""
    if not shifts:
        running_total = F.sum("_size").over(Window.orderBy("_at"))
        return df.withColumn("_before", running_total - F.col("_size"))
    df = df.withColumn("_block", F.shiftright("_at", shifts[0]))
    block_sizes = df.groupBy(F.col("_block").alias("_at")).agg(
        F.sum("_size").alias("_size")
    )
    block_offsets = _add_row_offsets(block_sizes, shifts[1:]).select(
        F.col("_at").alias("_block"), F.col("_before").alias("_start")
    )
    running_total = F.sum("_size").over(Window.partitionBy("_block").orderBy("_at"))
    return (
        df.withColumn("_within", running_total - F.col("_size"))
        .join(block_offsets, "_block")
        .withColumn("_before", F.col("_start") + F.col("_within"))
    )
