"""Exact search for similar pairs that the LSH forest does not emit in its dense regions.

Only cross-group pairs matter, so only shingles that occur in multiple groups are considered.
With shingles ordered rarest first, the overlap of two sets is at most the number of shingles each
has from their first shared shingle onward. This bounds the size of a matching set (``reach``).
Boilerplate and near matches of a large cluster fail this size filter and are pruned before the
pairwise join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import fan_out_join, lookup_join
from starmart.sinks.scratch import Scratch

_PARITY_WORDS = 8
_SIZE_FILTER = "other_size <= least(size, reach) and size <= other_reach"


def find_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur in more than one ``group``, with their row ``count``."""
    is_shared = F.min("group") != F.max("group")
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("count"), is_shared.alias("is_shared")
    )
    return key_counts.where("is_shared").drop("is_shared")


def find_cross_group_candidates(
    shingle_sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return cross-group candidate pairs (``doc_id``, ``other``), with no false negatives.

    The sets containing a shingle are split into two buckets (``side``): the largest group and all
    other groups. A set is joined to a bucket only if it passes the size filter against the
    bucket's loosest bounds. Members of the largest group skip their own bucket.
    """
    prefix_index = scratch.write(_build_prefix_index(shingle_sets, percent, scratch))
    smaller_sets = prefix_index.where("reach >= size").select(
        "shingle",
        *[F.col(name).alias(f"other_{name}") for name in prefix_index.columns[1:]],
    )
    largest_groups = (
        smaller_sets.groupBy("shingle", "other_group")
        .count()
        .groupBy("shingle")
        .agg(F.max_by("other_group", "count").alias("side"))
    )
    smaller_sets = lookup_join(
        smaller_sets, scratch.write(largest_groups), "shingle"
    ).withColumn("side", F.when(F.col("side") == F.col("other_group"), F.col("side")))
    bucket_bounds = smaller_sets.groupBy("shingle", "side").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    join_key = F.xxhash64("shingle", "side").alias("meeting")
    probes = (
        lookup_join(prefix_index, scratch.write(bucket_bounds), "shingle")
        .where(f"not group <=> side and {_SIZE_FILTER}")
        .select(join_key, *prefix_index.columns[1:])
    )
    pairs = fan_out_join(
        probes,
        smaller_sets.select(join_key, "*"),
        "meeting",
        parent_id=["doc_id"],
        child_id=["other_doc_id"],
    )
    id_columns = ("doc_id", "other_doc_id")
    return (
        pairs.where(f"group != other_group and {_SIZE_FILTER}")
        .where(
            (100 + percent) * _overlap_upper_bound()
            >= percent * (F.col("size") + F.col("other_size"))
        )
        .select(
            F.greatest(*id_columns).alias("doc_id"), F.least(*id_columns).alias("other")
        )
    )


def _build_prefix_index(
    shingle_sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Index each set by the shingles that could be the rarest one it shares with a similar set.

    Each row includes the set's statistics. ``shared`` counts its shingles that also occur in other
    groups, and each of those toggles one bit of its ``parity`` bitmap.
    """
    size = F.size("set").cast("long").alias("size")
    postings = shingle_sets.select(
        "doc_id", "group", size, F.explode("set").alias("shingle")
    )
    shingle_counts = scratch.write(find_cross_group_keys(postings, "shingle"))
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_overlap = F.row_number().over(frequency_window).cast("long")
    word_index = F.pmod("shingle", F.lit(_PARITY_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(shingle >>> 58))")
    parity_aggs = [
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(_PARITY_WORDS)
    ]
    return (
        lookup_join(postings, shingle_counts, "shingle")
        .withColumns(
            {
                "reach": F.floor((100 + percent) * max_overlap / percent)
                - F.col("size"),
                "shared": F.count("*").over(full_window),
                "parity": F.array(*[agg.over(full_window) for agg in parity_aggs]),
            }
        )
        .where(100 * F.col("reach") >= percent * F.col("size"))
        .select("shingle", "doc_id", "group", "size", "reach", "shared", "parity")
    )


def _overlap_upper_bound() -> Column:
    """Return an upper bound on a pair's overlap, based on their parity bitmaps.

    Each differing bit implies a shingle that only one of the sets contains. See Sandes, Teodoro
    and Melo, "Bitmap Filter" (2020). The bound is evaluated within the join, so pairs below the
    threshold are never emitted.
    """
    parity = F.col("parity")
    other_parity = F.col("other_parity")
    hamming_distance = sum(
        F.bit_count(parity[i].bitwiseXOR(other_parity[i])) for i in range(_PARITY_WORDS)
    )
    return (F.col("shared") + F.col("other_shared") - hamming_distance) / 2
