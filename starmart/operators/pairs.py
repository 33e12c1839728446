"""Exact co-occurrence counts without enumerating the member pairs of every group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import fan_out_join
from starmart.sinks.scratch import Scratch

_BLOCK_BITS = 6
_BLOCK_SIZE = 2**_BLOCK_BITS


def count_co_occurrences(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Count the groups containing each pair of integer members ``a`` <= ``b``, as ``groups``.

    Rows where ``a`` equals ``b`` count the groups containing that member. Nulls and duplicates
    are ignored. Each group is aggregated to one 64-bit bitmask per block of consecutive members,
    which has a fixed size regardless of the group's row count. Identical mask pairs are counted
    first, so only distinct ones are distributed across the cluster and exploded into members.
    The mask pairs of a group with many blocks are split across several tasks.
    """
    member_id = F.col(member_col).cast("bigint")
    bit_position = member_id.bitwiseAND(_BLOCK_SIZE - 1).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    masks = Scratch("masks").write(
        df.dropna(subset=[group_col, member_col])
        .groupBy(group_col, F.shiftright(member_id, _BLOCK_BITS).alias("block"))
        .agg(F.bit_or(bit).alias("mask"))
    )
    left = masks.toDF(group_col, "block_a", "mask_a")
    right = masks.toDF(group_col, "block_b", "mask_b")
    mask_pair_counts = (
        fan_out_join(
            left, right, group_col, parent_id=["block_a"], child_id=["block_b"]
        )
        .where(F.col("block_a") <= F.col("block_b"))
        .groupBy("block_a", "mask_a", "block_b", "mask_b")
        .count()
    )
    return (
        mask_pair_counts.withColumn(
            "a", F.explode(_decode_members("block_a", "mask_a"))
        )
        .withColumn("b", F.explode(_decode_members("block_b", "mask_b")))
        .where(F.col("a") <= F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("groups"))
    )


def _decode_members(block_col: str, mask_col: str) -> Column:
    positions = F.sequence(F.lit(0), F.lit(_BLOCK_SIZE - 1))
    set_bits = F.filter(positions, lambda position: F.bit_get(mask_col, position) == 1)
    return F.transform(
        set_bits, lambda position: F.shiftleft(block_col, _BLOCK_BITS) + position
    )
