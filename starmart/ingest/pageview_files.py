"""Pageview ingestion from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import get_first_per_key, union_all
from starmart.operators.id_sets import deduplicate_rows
from starmart.operators.sizes import limit_task_size
from starmart.schemas import (
    PAGEVIEW_ID,
    PAGEVIEW_LINES,
    PAGEVIEWS,
    QUARANTINED_LINES,
    TableSpec,
)
from starmart.sinks.loads import append_missing, read_or_create
from starmart.sinks.scratch import cached
from starmart.sinks.tables import WriteLabel, Store, Table
from starmart.sources.csv_files import parse_lines, read_lines
from starmart.sources.shop import Shop
from starmart.streaming.runner import (
    append_idempotently,
    create_stream_reader,
    process_stream,
)


def load_csv_files(
    store: Store, csv_dir: str, spec: TableSpec, files_per_batch: int | None = None
) -> None:
    """Append valid lines from new CSV files to a typed table and quarantine invalid lines.

    The directory is read as a stream that stops after the currently available files. Spark tracks
    processed files in the checkpoint, so no file is loaded twice after a rerun or interruption.
    """
    is_valid = F.col("is_valid")

    def write_batch(batch_df: DataFrame, label: WriteLabel) -> None:
        parsed = parse_lines(batch_df, spec)
        quarantine_columns = {
            name: F.when(~is_valid, F.col(name)) for name in QUARANTINED_LINES.columns
        }
        with cached(parsed.withColumns(quarantine_columns)) as df:
            for target, condition in ((spec, is_valid), (QUARANTINED_LINES, ~is_valid)):
                append_idempotently(
                    store.table(target),
                    df.where(condition).select(*target.columns),
                    label,
                )

    lines = read_lines(create_stream_reader(store.spark, files_per_batch), str(csv_dir))
    process_stream(lines, store, f"{spec.name}_csv", write_batch)


def append_new_pageviews(table: Table, lines: DataFrame) -> DataFrame:
    """Append and return the pageviews whose id is not already in the table.

    Existing rows are never updated. Valid lines are deduplicated by id, keeping the lowest
    ``line_id``.
    """
    valid_rows = (
        parse_lines(lines, PAGEVIEWS)
        .where("is_valid")
        .select("line_id", *PAGEVIEWS.columns)
    )
    return append_missing(
        table, get_first_per_key(valid_rows, PAGEVIEWS.key, ["line_id"]).drop("line_id")
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not parse as valid pageviews, with their file names."""
    return (
        parse_lines(lines, PAGEVIEWS)
        .where("not is_valid")
        .select(*QUARANTINED_LINES.columns)
    )


def run_load_pageview_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load a directory of pageview CSV files; return every line as 'loaded' or 'rejected'."""
    store = Store(spark, output_dir)
    load_csv_files(store, csv_dir, PAGEVIEWS, files_per_batch)
    loaded = store.read_or_empty(PAGEVIEWS).select(F.lit("loaded").alias("status"), "*")
    rejected = store.read_or_empty(QUARANTINED_LINES).select(
        F.lit("rejected").alias("status"), F.col("line_text").alias("bad_line")
    )
    return union_all([loaded, rejected])


def run_append_new_pageviews(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new pageviews to the table, seeding it from the deduplicated source if missing."""
    shop = Shop(spark, source_dir)
    table = Store(spark, output_dir).table(PAGEVIEWS)
    lines = shop.table(PAGEVIEW_LINES)
    with limit_task_size(shop.pageviews, lines):
        read_or_create(table, deduplicate_rows(shop.pageviews, PAGEVIEW_ID))
        return append_new_pageviews(table, lines)
