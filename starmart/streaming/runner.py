"""Streaming helpers for file sources, checkpointing and exactly-once writes.

After an interruption, Spark replays the last micro-batch with the same batch ID and rows. A write
is therefore idempotent if it is an upsert, or is labelled with its batch ID and skipped on replay.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmart.operators.changes import mark_as_upserts
from starmart.operators.id_sets import build_id_bitmap, deduplicate_new_ids
from starmart.schemas import TableSpec
from starmart.session import temporary_settings
from starmart.sinks.scratch import Scratch
from starmart.sinks.tables import WriteLabel, Store, Table

# Late data must not be dropped, so state never expires and must be stored on disk. Join state
# format 3 keeps both sides in one state store. No-data micro-batches would only evict state.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that reads each file once, including files with old timestamps."""
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup="true")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    inbox_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``<inbox_dir>/<table name>`` using the table's schema."""
    reader = create_stream_reader(spark, files_per_batch).schema(spec.schema)
    return reader.parquet(f"{inbox_dir}/{spec.name}")


def first_arrivals(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key without a watermark, keeping the first row to arrive.

    Streaming ``dropDuplicates`` does no map-side deduplication, so a hot key would overload one
    task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def process_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, WriteLabel], None],
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> None:
    """Pass each micro-batch and its label to ``write_batch``, resuming from the last checkpoint.

    By default, the call returns once all available files are processed. With an ``interval`` such
    as '1 minute', it keeps polling for new files. The checkpoint is stored alongside the output
    tables so that they stay in sync.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.location}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(
                batch_df, WriteLabel(name, str(batch_id))
            )
        )
    )
    with temporary_settings(stream.sparkSession, STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_deduplicated_stream(
    stream: DataFrame,
    key: str,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, WriteLabel], None],
    *,
    interval: str | None = None,
) -> None:
    """Run ``process_stream`` on only the first row per integer ID, however late duplicates arrive.

    Each batch is joined to a bitmap table of previously seen IDs, which is much cheaper than a
    state store lookup and write per row. A batch's IDs are recorded only after ``write_batch``
    succeeds, so replaying a failed batch treats the same rows as new.
    """
    seen_ids = get_state_table(store, f"{name}_ids")

    def write_new_rows(batch_df: DataFrame, label: WriteLabel) -> None:
        if seen_ids.has_label(label):
            return
        with Scratch("first-arrivals") as scratch:
            new_df = scratch.write(
                deduplicate_new_ids(
                    batch_df, key, seen_ids.read() if seen_ids.exists() else None
                )
            )
            write_batch(new_df, label)
            seen_ids.append(build_id_bitmap(new_df, key), label=label)

    process_stream(stream, store, name, write_new_rows, interval=interval)


def get_state_table(store: Store, name: str) -> Table:
    """Return a stream's internal state table, stored alongside its checkpoint."""
    return store.folder("_streams").table(name)


def append_idempotently(table: Table, df: DataFrame, label: WriteLabel) -> None:
    """Append a batch unless a previous attempt already committed it."""
    if table.has_label(label):
        _write_to_noop_sink(df)
    else:
        table.append(df, label=label)


def increment_totals_idempotently(
    table: Table, increments: DataFrame, label: WriteLabel
) -> None:
    """Add a batch's measures to the running totals by key, unless it was already committed."""
    if table.has_label(label):
        _write_to_noop_sink(increments)
        return
    df = increments.withColumn("is_changed", F.lit(True))
    if table.exists():
        df = df.unionByName(table.read().withColumn("is_changed", F.lit(False)))
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in increments.schema
        if field.name not in table.key
    ]
    totals = df.groupBy(*table.key).agg(
        *sum_exprs, F.bool_or("is_changed").alias("is_changed")
    )
    table.merge(
        mark_as_upserts(totals.where("is_changed").drop("is_changed")), label=label
    )


def _write_to_noop_sink(df: DataFrame) -> None:
    """Evaluate and discard a batch, since streaming state only advances if the batch is consumed."""
    df.write.format("noop").mode("append").save()
