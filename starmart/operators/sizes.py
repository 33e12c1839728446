"""Spark's size estimates from ``EXPLAIN COST``, used only to choose an execution plan."""

import math
import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import temporary_settings

TASK_BYTES_SETTING = "spark.starmart.taskBytes"
DEFAULT_TASK_BYTES = "16m"

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Shuffle data is a few times larger than the same rows in Parquet.
_PARTITIONS_PER_SPLIT = 4

_SIZE_ESTIMATE_PATTERN = re.compile(r"Statistics\(sizeInBytes=([\d.E+]+ \w+)")
_INPUT_NODE_PATTERN = re.compile(r"[\s:+-]*(\w*Relation\w*|Range|LogicalRDD)\b")
_FILE_RELATION_PATTERN = re.compile(r"[\s:+-]*Relation\b")
_UNITS = "bkmgtpe"


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    _, size = _get_plan_size_estimates(df)[0]
    return size <= _get_broadcast_threshold(df)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether a DataFrame's combined inputs are small enough for a single task."""
    input_sizes = [
        size
        for node, size in _get_plan_size_estimates(df)
        if _INPUT_NODE_PATTERN.match(node)
    ]
    return sum(input_sizes) <= _get_broadcast_threshold(df)


def limit_task_size(*input_dfs: DataFrame) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes, so larger input files produce more tasks, not larger ones.

    Grouping by a nearly unique key holds all rows of a task in memory, where they take ten to
    twenty times their compressed size. Each task therefore reads at most
    ``spark.starmart.taskBytes`` from files, or about half that from a shuffle. Session settings
    that already give smaller partitions are preserved. The settings are session-wide, so enter
    the context before starting any threads.
    """
    spark = input_dfs[0].sparkSession
    max_task_bytes = _parse_bytes(
        spark.conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES)
    )
    file_bytes = sum(
        size
        for df in input_dfs
        for node, size in _get_plan_size_estimates(df)
        if _FILE_RELATION_PATTERN.match(node)
    )
    num_partitions = math.ceil(_PARTITIONS_PER_SPLIT * file_bytes / max_task_bytes)
    settings = {
        _MAX_PARTITION_BYTES_SETTING: min(
            max_task_bytes, _parse_bytes(spark.conf.get(_MAX_PARTITION_BYTES_SETTING))
        ),
        _ADVISORY_PARTITION_BYTES_SETTING: min(
            max_task_bytes / 2,
            _parse_bytes(spark.conf.get(_ADVISORY_PARTITION_BYTES_SETTING)),
        ),
        _SHUFFLE_PARTITIONS_SETTING: max(
            num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
        ),
    }
    return temporary_settings(
        spark, {name: str(int(value)) for name, value in settings.items()}
    )


def _get_plan_size_estimates(df: DataFrame) -> list[tuple[str, float]]:
    """Return the optimized plan's nodes, root first, with their estimated sizes in bytes."""
    # The query references the DataFrame through a temporary view, and dropping a view of a cached
    # DataFrame would uncache it. Adding a column gives a different plan, which avoids that.
    probe_df = df.withColumn("_probe", F.lit(None))
    (row,) = df.sparkSession.sql("EXPLAIN COST TABLE {rows}", rows=probe_df).collect()
    matches = (
        (line, _SIZE_ESTIMATE_PATTERN.search(line)) for line in row.plan.splitlines()
    )
    return [(line, _parse_bytes(match[1])) for line, match in matches if match]


def _get_broadcast_threshold(df: DataFrame) -> float:
    return _parse_bytes(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def _parse_bytes(size: str) -> float:
    """Parse a size string such as ``-1``, ``256k`` or ``1.5 MiB`` into a number of bytes."""
    number, unit = re.fullmatch(r"(.*\d)\s*([a-z]?)i?b?", size.strip().lower()).groups()
    return float(number) * 1024 ** _UNITS.index(unit)
