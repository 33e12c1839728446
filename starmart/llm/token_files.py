"""Read and write token ids as ORC files sorted by document id.

A token store is a directory with two datasets::

    shards/part-00000-....orc    doc_id, shard, start_in_shard, n_tokens, ids
    index/part-00000-....orc     one row per shard: doc_id range, counts and start offset

ORC stores the token ids and list lengths with integer run-length encoding. Each shard holds one
range of document ids in stripes that are read in parallel. Lookups skip files and stripes using
their statistics, and skip row groups using the row index and its Bloom filter on ``doc_id``.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import tokenizing
from starmart.llm.arrays import to_list_array, counts_to_offsets
from starmart.llm.corpus import deduplicate_by_id, sanitize_text
from starmart.llm.tasks import Columns, in_small_batches, map_batches, iter_text_blocks
from starmart.operators.joins import lookup_join

STRIPE_BYTES = 2**25
ROW_INDEX_STRIDE = 1000

_ENCODED_SCHEMA = "doc_id long, start_in_shard long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"
_INDEX_SCHEMA = "shard int, first_id long, last_id long, documents long, tokens long, shard_start long"


@in_small_batches
def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each full text, append ``end_id`` and write a token store to a new directory.

    Texts are shuffled once to range-partition them by ``doc_id``; token ids are never shuffled.
    The index is written last, so its presence marks the store as complete. Null or empty text
    encodes to just ``end_id``. Rows with a null ``doc_id`` are dropped, and duplicate ids keep
    the greatest text. Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    encode = tokenizing.make_text_encoder(spark, tokenizer_file, end_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for keys, texts in iter_text_blocks(batches, tokenizing.BLOCK_BYTES):
            ids, counts = encode(texts)
            yield keys["doc_id"], offset + counts_to_offsets(counts)[
                :-1
            ], counts, to_list_array(ids, counts)
            offset += len(ids)

    sorted_docs = (
        deduplicate_by_id(documents.select("doc_id", "text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("text", sanitize_text())
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROW_INDEX_STRIDE,
        "orc.row.index.stride": ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    shards = map_batches(sorted_docs, encode_batches, _ENCODED_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    shards.write.options(**orc_options).orc(f"{location}/shards")
    _build_shard_index(_read_shards(spark, location)).write.orc(f"{location}/index")


def read_token_files(
    spark: SparkSession, location: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids``, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset. The ``doc_ids`` filter, like any downstream
    filter on ``doc_id``, is pushed down to the ORC metadata.
    """
    shards = _read_shards(spark, location)
    if doc_ids is not None:
        shards = shards.where(F.col("doc_id").isin(list(doc_ids)))
    shard_offsets = read_shard_index(spark, location).select("shard", "shard_start")
    start = F.col("shard_start") + F.col("start_in_shard")
    joined = lookup_join(shards, shard_offsets, "shard")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")


def read_shard_index(spark: SparkSession, location: str) -> DataFrame:
    """Read each shard's ``doc_id`` range, document and token counts, and start offset."""
    return spark.read.schema(_INDEX_SCHEMA).orc(f"{location}/index")


def _read_shards(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{location}/shards")


def _build_shard_index(shards: DataFrame) -> DataFrame:
    """Compute shard statistics and offsets. The unpartitioned window has only one row per file."""
    shard_stats = shards.groupBy("shard").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("first_id"))
    return shard_stats.withColumn("shard_start", cumulative_tokens - F.col("tokens"))
