"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed partition only if both join inputs come directly from a
shuffle and nothing downstream relies on the join's partitioning, which rules out most joins to an
aggregate. These joins detect hot keys first and salt only those. Detection only affects the
query plan: the result is always the same as that of a plain join.

A key is hot if it would fill more than a quarter of an average shuffle partition and has at
least ``spark.starmart.hotKeyRows`` rows. There are therefore at most four hot keys per partition.
All of them are salted, each with only as many salts as its size requires.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.sizes import is_auto_broadcast, has_small_inputs

HOT_KEY_ROWS_SETTING = "spark.starmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
BROADCAST_ROWS_SETTING = "spark.starmart.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

_SALTS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_HOT_KEY = 100


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    A lookup below Spark's auto-broadcast threshold uses a plain join. Otherwise the rows of each
    hot key, including null, are salted and the matching lookup rows are replicated for each salt.
    ``keys_like`` is a cheaper DataFrame to sample for hot keys, such as the table that ``df`` was
    derived from.

    The salt is derived from the row's input partition id. Unlike a random number it is stable
    across task retries, and unlike a row hash it spreads out exact duplicates.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot repeat its lookup rows")
    join_keys = [on] if isinstance(on, str) else list(on)
    key_source_df = df if keys_like is None else keys_like
    if has_small_inputs(key_source_df) or is_auto_broadcast(lookup_df):
        return df.join(lookup_df, join_keys, how)
    key_hash = _digest(df, join_keys)
    hot_keys = find_hot_keys(key_source_df, key_hash)
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)
    salt_count = _get_salt_count(key_hash, hot_keys)
    salted_df = df.withColumn("_salt", F.pmod(F.spark_partition_id(), salt_count))
    replicated_df = lookup_df.withColumn("_salt", _explode_range(salt_count))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    count_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a narrow, fixed-width ``lookup_df``, choosing the strategy by its row count.

    A lookup of up to ``spark.starmart.broadcastRows`` rows is broadcast to avoid shuffling a wide
    ``df``. A larger one falls back to ``skew_join``. The lookup should be materialised, unless
    ``count_like`` provides a cheaper DataFrame to count that has at least as many rows.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if (count_like or lookup_df).count() <= broadcast_threshold:
        return df.join(F.broadcast(lookup_df), on, how)
    return skew_join(df, lookup_df, on, how)


def fan_out_join(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    *,
    parent_id: Sequence[str],
    child_id: Sequence[str],
    parents_like: DataFrame | None = None,
    children_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join parents to all their children, distributing the output evenly across partitions.

    Unless both sides are small, their rows are counted once per key. Hot keys are identified by
    the product of the two counts, and their parents and children are hashed by id into a salt
    grid. Grid cells are assigned to shuffle partitions round-robin. ``parents_like`` and
    ``children_like`` are cheaper DataFrames to count; the latter's keys must all be in ``children``.
    """
    if is_auto_broadcast(children) and has_small_inputs(parents_like or parents):
        return parents.join(children, on, "left")
    children = children.where(F.isnotnull(on))
    key_hash = _digest(parents, [on])
    grids = _build_salt_grids(
        (parents_like or parents).select(key_hash),
        (children_like or children).where(F.isnotnull(on)).select(key_hash),
    )
    if not grids:
        return parents.join(children, on, "left")
    spark = parents.sparkSession
    grids_df = F.broadcast(spark.createDataFrame(pa.Table.from_pylist(grids)))
    num_partitions = _get_shuffle_partitions(spark)

    def partition_by_cell(
        df: DataFrame, grid_row: Column, grid_column: Column
    ) -> DataFrame:
        cell_id = (
            F.col("_first_cell") + F.col("_row") * F.col("_width") + F.col("_column")
        )
        return (
            df.join(grids_df, key_hash == F.col("_digest"), "left")
            .fillna({"_height": 1, "_width": 1})
            .withColumn("_row", grid_row)
            .withColumn("_column", grid_column)
            .select(*df.columns, F.coalesce(cell_id, key_hash).alias("_cell"))
            .withColumn(
                "_partition", F.pmod("_cell", F.lit(num_partitions)).cast("int")
            )
            .repartitionById(num_partitions, "_partition")
        )

    height, width = F.col("_height"), F.col("_width")
    left_df = partition_by_cell(
        parents, F.pmod(F.xxhash64(*parent_id), height), _explode_range(width)
    )
    right_df = partition_by_cell(
        children, _explode_range(height), F.pmod(F.xxhash64(*child_id), width)
    )
    joined_df = left_df.join(
        right_df.withColumn("_met", F.lit(True)), [on, "_cell", "_partition"], "left"
    )
    # Drop unmatched replicas: a replicated parent always has children in at least one cell.
    is_replicated = key_hash.isin(
        [grid["_digest"] for grid in grids if grid["_width"] > 1]
    )
    return joined_df.where(F.col("_met") | ~is_replicated).drop(
        "_cell", "_partition", "_met"
    )


def find_hot_keys(df: DataFrame, key_expr: Column) -> dict:
    """Detect hot keys from a sample and map each to the number of splits it needs."""
    spark = df.sparkSession
    hot_key_threshold = _get_hot_key_threshold(spark)
    sample_threshold = min(hot_key_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    sample_counts = (
        df.select(key_expr.alias("value"))
        .sample(sample_threshold / hot_key_threshold, seed=0)
        .groupBy("value")
        .agg(F.count("*").alias("weight"))
    )
    return {
        row["value"]: row["pieces"]
        for row in _collect_hot_keys(sample_counts, sample_threshold)
    }


def _collect_hot_keys(key_weights: DataFrame, min_weight: int) -> list:
    """Collect hot keys by descending ``weight``, each with its number of splits (``pieces``)."""
    total_splits = _SALTS_PER_PARTITION * _get_shuffle_partitions(
        key_weights.sparkSession
    )
    split_size = key_weights.select(
        F.greatest(F.sum("weight") / total_splits, F.lit(min_weight))
    ).scalar()
    hot_keys_df = key_weights.withColumn("share", F.col("weight") / split_size).where(
        "share >= 1"
    )
    hot_keys = hot_keys_df.withColumn("pieces", F.ceil("share")).collect()
    return sorted(hot_keys, key=lambda row: -row["share"])


def _build_salt_grids(
    parent_keys: DataFrame, child_keys: DataFrame
) -> list[dict[str, int]]:
    """Build a salt grid for each key with skewed join output, keeping its cells nearly square."""
    key_weights = (
        parent_keys.toDF("key")
        .selectExpr("key", "1d as parents", "0d as children")
        .union(child_keys.selectExpr("*", "0d", "1d"))
        .groupBy("key")
        .agg(F.sum("parents").alias("parents"), F.sum("children").alias("children"))
        .withColumn("children", F.greatest("children", F.lit(1)))
        .withColumn("weight", F.col("parents") * F.col("children"))
    )
    grids, cell_offset = [], 0
    for hot_key in _collect_hot_keys(
        key_weights, _get_hot_key_threshold(key_weights.sparkSession)
    ):
        ideal_width = round(
            math.sqrt(hot_key.pieces * hot_key.children / hot_key.parents)
        )
        width = max(1, min(ideal_width, hot_key.pieces, int(hot_key.children)))
        height = math.ceil(hot_key.pieces / width)
        grids.append(
            {
                "_digest": hot_key.key,
                "_height": height,
                "_width": width,
                "_first_cell": cell_offset,
            }
        )
        cell_offset += height * width
    return grids


def _digest(df: DataFrame, key_columns: Sequence[str]) -> Column:
    return F.xxhash64(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in key_columns]
    )


def _get_salt_count(key_hash: Column, hot_keys: Mapping[int, int]) -> Column:
    """Return each key's salt count, rounded up to a power of two to limit ``isin`` checks."""
    hashes_by_salt_count = defaultdict(list)
    for hash_value, num_splits in hot_keys.items():
        hashes_by_salt_count[2 ** (num_splits - 1).bit_length()].append(hash_value)
    count_exprs = [
        F.when(key_hash.isin(hashes), count)
        for count, hashes in hashes_by_salt_count.items()
    ]
    return F.coalesce(*count_exprs, F.lit(1))


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
