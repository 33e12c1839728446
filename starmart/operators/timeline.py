"""Skew-safe lookups over each key's events that never put a long timeline into a single task.

A regular key uses one window over all its rows. A hot key is partitioned by hour, and lookups
that cross an hour boundary use a second window over the key's hours. That window has one row per
active hour, so its size is bounded by the time span of the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import to_epoch_hour
from starmart.operators.frames import union_all
from starmart.operators.joins import find_hot_keys

# On equal timestamps, range starts sort before events and range ends after: bounds are inclusive.
_OPENS, _EVENT, _CLOSES = 0, 1, 2


def add_next_value(
    events: DataFrame, by: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Deduplicate events and add ``next_<value_col>`` from the key's next event, or null if last.

    ``order_cols`` lists the timestamp column, then any tie-breakers. Events with the same key and
    the same values in all of them are duplicates. None of the named columns may be null.
    """
    output_col = f"next_{value_col}"
    sort_key = F.struct(*order_cols)

    def add_lead_value(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        is_last_copy = ~sort_key.eqNullSafe(F.lead(sort_key).over(window))
        window_cols = {
            output_col: F.lead(value_col).over(window),
            "_opening": F.first(value_col).over(window),
        }
        return df.withColumns({**window_cols, "_is_last_copy": is_last_copy}).where(
            "_is_last_copy"
        )

    hot_keys = list(find_hot_keys(events, F.col(by)))
    is_hot = F.col(by).isin(hot_keys)
    result_dfs = [add_lead_value(events.where(~is_hot), by)]
    if hot_keys:
        hot_events = (
            events.where(is_hot)
            .distinct()
            .withColumn("_hour", to_epoch_hour(order_cols[0]))
        )
        within_hour_df = add_lead_value(hot_events, by, "_hour")
        next_hour_first_value = F.lead("_opening").over(
            Window.partitionBy(by).orderBy("_hour")
        )
        result_dfs.append(within_hour_df.where(F.isnotnull(output_col)))
        result_dfs.append(
            within_hour_df.where(F.isnull(output_col)).withColumn(
                output_col, next_hour_first_value
            )
        )
    return union_all(df.select(*events.columns, output_col) for df in result_dfs)


def find_first_and_last_in_range(
    ranges: DataFrame,
    events: DataFrame,
    by: str,
    bounds: tuple[str, str],
    event_order: Sequence[str],
) -> DataFrame:
    """Return the first and last event with a matching key within each time range.

    ``bounds`` names the start and end columns of ``ranges``; both are inclusive.
    ``event_order`` lists the event timestamp column, then tie-breakers or pass-through columns.
    A range that contains an event yields two rows, with ``edge`` 'first' or 'last' and the struct
    ``event``. Nulls never match.

    This avoids a range join. Range boundaries are unioned and sorted with the events, then each
    start takes the next event and each end takes the previous one.
    """
    start_col, end_col = bounds
    time_col = event_order[0]
    event_struct = F.struct(*event_order)
    ranges = ranges.dropna(subset=[by, start_col, end_col])
    events = events.dropna(subset=[by, time_col])
    boundary_structs = [
        F.struct(F.col(bound).alias("_at"), F.lit(kind).alias("_kind"))
        for bound, kind in ((start_col, _OPENS), (end_col, _CLOSES))
    ]
    boundaries = ranges.select("*", F.inline(F.array(*boundary_structs)))
    event_rows = events.select(
        by,
        F.col(time_col).alias("_at"),
        F.lit(_EVENT).alias("_kind"),
        event_struct.alias("_event"),
    )

    hot_keys = list(
        find_hot_keys(events.select(by).union(ranges.select(by)), F.col(by))
    )
    is_hot = F.col(by).isin(hot_keys)
    nearest_df = _find_nearest_events(
        union_all([boundaries.where(~is_hot), event_rows.where(~is_hot)]), [by]
    )
    if hot_keys:
        nearest_df = union_all(
            [
                nearest_df,
                _find_nearest_events_by_hour(
                    boundaries.where(is_hot), event_rows.where(is_hot), by
                ),
            ]
        )

    is_start = F.col("_kind") == _OPENS
    return nearest_df.select(
        *ranges.columns,
        F.when(is_start, "first").otherwise("last").alias("edge"),
        F.when(is_start, F.col("_following"))
        .otherwise(F.col("_preceding"))
        .alias("event"),
    ).where(F.col("event")[time_col].between(F.col(start_col), F.col(end_col)))


def _build_neighbour_columns(
    partition_cols: list[str], order_cols: list[str], first_col: str, last_col: str
) -> dict[str, Column]:
    """Build the max of ``last_col`` over preceding rows and min of ``first_col`` over later rows.

    Later rows use a growing window frame in reverse order; a shrinking frame takes quadratic time.
    """
    preceding_window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return {
        "_preceding": F.max(last_col).over(preceding_window.orderBy(*order_cols)),
        "_following": F.min(first_col).over(
            preceding_window.orderBy(*map(F.desc, order_cols))
        ),
    }


def _find_nearest_events(timeline: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Return each range boundary with the previous and next event in its partition."""
    neighbour_cols = _build_neighbour_columns(
        partition_cols, ["_at", "_kind"], "_event", "_event"
    )
    return timeline.withColumns(neighbour_cols).where(F.col("_kind") != _EVENT)


def _find_nearest_events_by_hour(
    boundaries: DataFrame, event_rows: DataFrame, by: str
) -> DataFrame:
    """Find each range boundary's previous and next event for hot keys, partitioning by hour.

    Only the first and last event at each timestamp can match, so the others are dropped.
    """
    first_and_last = F.array_distinct(F.array(F.min("_event"), F.max("_event")))
    event_rows = event_rows.groupBy(by, "_at", "_kind").agg(
        F.explode(first_and_last).alias("_event")
    )
    timeline = union_all([boundaries, event_rows]).withColumn(
        "_hour", to_epoch_hour("_at")
    )
    cross_hour_df = (
        timeline.groupBy(by, "_hour")
        .agg(F.min("_event").alias("_first"), F.max("_event").alias("_last"))
        .select(
            by,
            "_hour",
            *_build_neighbour_columns([by], ["_hour"], "_first", "_last").values(),
        )
        .toDF(by, "_hour", "_preceding_hour", "_following_hour")
    )
    nearest_cols = {
        side: F.coalesce(side, f"{side}_hour") for side in ("_preceding", "_following")
    }
    within_hour_df = _find_nearest_events(timeline, [by, "_hour"])
    return within_hour_df.join(cross_hour_df, [by, "_hour"]).withColumns(nearest_cols)
