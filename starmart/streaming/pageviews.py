"""Streaming jobs for pageviews, which arrive out of order and may contain duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import to_day
from starmart.operators.changes import mark_as_upserts
from starmart.operators.id_sets import flag_known_ids
from starmart.operators.keys import filter_by_keys
from starmart.schemas import (
    PAGEVIEW_ID,
    PAGEVIEWS,
    QUARANTINED_PAGEVIEWS,
    SESSION_ID,
    SESSION_SUMMARIES,
)
from starmart.sinks.scratch import cached
from starmart.sinks.tables import WriteLabel, Store
from starmart.sources.shop import Shop
from starmart.streaming.runner import (
    append_idempotently,
    read_table_stream,
    process_deduplicated_stream,
    get_state_table,
)


def ingest_pageviews(
    pageviews: DataFrame, sessions: DataFrame, store: Store, interval: str | None = None
) -> None:
    """Deduplicate and append streamed pageviews, quarantining those with an unknown session ID."""
    is_orphan = F.isnotnull(SESSION_ID) & ~F.col("is_known")

    def write_batch(batch_df: DataFrame, label: WriteLabel) -> None:
        with cached(flag_known_ids(batch_df, SESSION_ID, sessions)) as flagged_df:
            for spec, condition in (
                (PAGEVIEWS, ~is_orphan),
                (QUARANTINED_PAGEVIEWS, is_orphan),
            ):
                append_idempotently(
                    store.table(spec),
                    flagged_df.where(condition).drop("is_known"),
                    label,
                )

    process_deduplicated_stream(
        pageviews, PAGEVIEW_ID, store, "pageview_ingest", write_batch, interval=interval
    )


def count_ingested_pageviews(store: Store) -> DataFrame:
    """Count the store's loaded and quarantined pageviews per day."""
    loaded_df, quarantined_df = (
        store.read_or_empty(spec).select(
            "created_at", F.lit(spec is PAGEVIEWS).alias("is_loaded")
        )
        for spec in (PAGEVIEWS, QUARANTINED_PAGEVIEWS)
    )
    grouped_by_day = loaded_df.union(quarantined_df).groupBy(
        to_day("created_at").alias("view_date")
    )
    return grouped_by_day.agg(
        F.count_if("is_loaded").alias("loaded_rows"),
        F.count_if(~F.col("is_loaded")).alias("quarantined_rows"),
    )


def summarize_sessions(
    pageviews: DataFrame, store: Store, interval: str | None = None
) -> None:
    """Upsert the summaries of the sessions affected by each micro-batch of pageviews.

    Valid, deduplicated pageviews are kept in a state table, from which affected sessions are
    recomputed. Min/max statistics let Spark skip files outside the batch's session ID range.
    """
    table = store.table(SESSION_SUMMARIES)
    state_table = get_state_table(store, f"{table.name}_views")

    def write_batch(batch_df: DataFrame, label: WriteLabel) -> None:
        append_idempotently(state_table, batch_df, label)
        min_id, max_id = batch_df.agg(F.min(SESSION_ID), F.max(SESSION_ID)).first()
        session_pageviews = filter_by_keys(
            batch_df,
            state_table.read().where(F.col(SESSION_ID).between(min_id, max_id)),
            SESSION_ID,
        )
        table.merge(
            mark_as_upserts(_build_session_summaries(session_pageviews)), label=label
        )

    valid_pageviews = pageviews.dropna(
        subset=[SESSION_ID, "created_at", "pageview_url"]
    )
    process_deduplicated_stream(
        valid_pageviews, PAGEVIEW_ID, store, table.name, write_batch, interval=interval
    )


def _build_session_summaries(pageviews: DataFrame) -> DataFrame:
    """Compute each session's count and first and last view from complete, deduplicated pageviews."""
    pageview = F.struct("created_at", PAGEVIEW_ID, "pageview_url")
    return pageviews.groupBy(SESSION_ID).agg(
        F.count("*").alias("pageview_count"),
        F.min(pageview)["created_at"].alias("started_at"),
        F.max(pageview)["created_at"].alias("ended_at"),
        F.min(pageview)["pageview_url"].alias("landing_url"),
        F.max(pageview)["pageview_url"].alias("exit_url"),
    )


def run_stream_pageview_ingest(
    spark: SparkSession,
    inbox_dir: str,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming pageviews, dropping duplicates and quarantining those with unknown sessions.

    Sessions are looked up in a snapshot of ``source_dir`` taken when the job starts.
    """
    store = Store(spark, output_dir)
    pageviews = read_table_stream(spark, inbox_dir, PAGEVIEWS, files_per_batch)
    ingest_pageviews(pageviews, Shop(spark, source_dir).sessions, store, interval)
    return count_ingested_pageviews(store)


def run_stream_session_summaries(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each session's landing page, exit page and pageview count as pageviews arrive."""
    store = Store(spark, output_dir)
    summarize_sessions(
        read_table_stream(spark, inbox_dir, PAGEVIEWS, files_per_batch), store, interval
    )
    return store.read_or_empty(SESSION_SUMMARIES)
