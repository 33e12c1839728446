"""Approximate nearest neighbour search by cosine similarity, using sharded hash-prefix forests.

Vectors are hash-partitioned into shards by id, so clustered or duplicate vectors do not cause
skew. Queries are partitioned into blocks in the same way. Each task builds one shard's forest
and searches it for one query block, and the top results per shard are then merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.corpus import deduplicate_by_id
from starmart.llm.prefix_forest import PrefixForest
from starmart.llm.tasks import ship_library

TREES = 96
RECALL = 0.95
SHARD_ROWS = 16_384
BLOCK_QUERIES = 8192

_QUERY_BATCH_SIZE = 256
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = RECALL,
    trees: int = TREES,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Each true
    neighbour is found with probability at least ``recall``. ``score`` is the exact cosine
    similarity in double precision, ties resolve to the smaller id, and a query never matches its
    own id. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or
    non-finite component. For duplicate ids the greatest vector is used, and only vectors of the
    same dimension are compared.
    """

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        forest = PrefixForest(*_unpack_vectors(shard), trees)
        batches = (
            block.slice(offset, _QUERY_BATCH_SIZE)
            for offset in range(0, len(block), _QUERY_BATCH_SIZE)
        )
        results = (
            forest.search(*_unpack_vectors(batch), k, recall) for batch in batches
        )
        result_columns = (
            [result.query_ids, result.ids, result.cosines] for result in results
        )
        return pa.concat_tables(
            pa.table(columns, schema=_RESULT_SCHEMA) for columns in result_columns
        )

    ship_library(vectors.sparkSession)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    index_df = _prepare_vectors(vectors).withColumns(
        {
            "shard": _hash_partition_id(num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    query_df = _prepare_vectors(queries).withColumns(
        {
            "shard": _explode_partition_ids(num_shards),
            "block": _hash_partition_id(num_blocks),
        }
    )
    group_keys = ("shard", "block", "dimensions")
    cogrouped = index_df.groupBy(*group_keys).cogroup(query_df.groupBy(*group_keys))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = df.select(F.col("vec_id").cast("long"), "embedding").where(
        is_finite & is_nonzero
    )
    return deduplicate_by_id(df, "vec_id", "embedding").select(
        F.col("vec_id").alias("id"),
        F.col("embedding").alias("vector"),
        F.size("embedding").alias("dimensions"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(table["vector"]).to_numpy().astype(np.float64)
    return table["id"].to_numpy(), values.reshape(len(table), -1)
