"""General-purpose DataFrame helpers."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_HASH_GROUPS_PER_ROW = 16


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer knows to be empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def is_in_null_safe(column: Column, allowed_values: Collection) -> Column:
    """Like ``isin``, but also match nulls if ``allowed_values`` contains ``None``."""
    is_allowed = column.isin([value for value in allowed_values if value is not None])
    return is_allowed | column.isNull() if None in allowed_values else is_allowed


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a join."""
    combined_df = union_all(single_row_dfs)
    return combined_df.agg(*[F.max(name).alias(name) for name in combined_df.columns])


def count_table_rows(
    tables: Mapping[str, DataFrame], name_column: str = "table_name"
) -> DataFrame:
    """Return the name and ``row_count`` of each table, including empty tables."""
    return union_all(
        df.select(F.lit(name).alias(name_column), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns`` once per key, assuming rows that share a key are duplicates.

    The result is partitioned by the key, so a join on it needs no further shuffle of this side.
    """
    return df.select(key, *columns).dropDuplicates([key])


def get_first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark also applies the row number filter within each input partition, so a hot key shuffles
    only one row per partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*order_by)
    )
    return (
        df.withColumn("_position", row_number)
        .where(F.col("_position") == 1)
        .drop("_position")
    )


def get_first_distinct_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` distinct rows with the smallest keys.

    Rows that share a key must be duplicates. Deduplicating the whole table would need a full
    shuffle, so keys are hashed into a few buckets instead. The minimum keys of ``limit`` buckets
    are distinct, so the largest of them is an upper bound on the keys in the result, and only
    rows up to that bound are deduplicated.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(max(limit, 1) * _HASH_GROUPS_PER_ROW))
    bucket_ranges = df.groupBy(bucket).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    upper_bound = (
        bucket_ranges.orderBy("low")
        .limit(limit)
        .select(F.when(F.count("*") == limit, F.max("low")).otherwise(F.max("high")))
    )
    return (
        df.where(F.col(key) <= upper_bound.scalar())
        .distinct()
        .orderBy(key)
        .limit(limit)
    )
