"""Distributed primary and foreign key checks, since Parquet enforces neither constraint."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.errors import IntegrityError
from starmart.operators.id_sets import get_bit_mask, get_bit_position, get_word_index
from starmart.operators.joins import lookup_join, skew_join
from starmart.schemas import ID

_EXAMPLES_IN_ERROR = 3


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return reduce(operator.or_, map(F.isnull, columns))


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with ``row_count`` and ``problem``."""
    violation_type = F.when(any_null(key_columns), "null").when(
        F.col("row_count") > 1, "duplicate"
    )
    key_counts = df.groupBy(*key_columns).agg(F.count("*").alias("row_count"))
    return key_counts.withColumn("problem", violation_type).where(
        F.isnotnull("problem")
    )


def require_no_rows(violations: DataFrame, message: str) -> None:
    """Raise an ``IntegrityError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_EXAMPLES_IN_ERROR)
    if examples:
        raise IntegrityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_primary_key(
    df: DataFrame, key_columns: Sequence[str], table_name: str
) -> None:
    """Raise an ``IntegrityError`` if any key contains a null or is duplicated."""
    if [df.schema[name].dataType for name in key_columns] == [ID] and _are_unique_ids(
        df, *key_columns
    ):
        return
    require_no_rows(
        find_key_violations(df, key_columns),
        f"{table_name} breaks its key {list(key_columns)}",
    )


def _are_unique_ids(df: DataFrame, id_column: str) -> bool:
    """Check that ids are unique and non-null, using a bitmap to pack up to 64 ids into one row."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast(ID), F.col(id_column).bitwiseAND(63).cast("int")
    )
    grouped_by_word = df.groupBy(F.shiftright(id_column, 6))
    is_unique = F.count("*").eqNullSafe(F.bit_count(F.bit_or(bit_mask)))
    return (
        not grouped_by_word.agg(is_unique.alias("is_sound"))
        .where("not is_sound")
        .count()
    )


def require_stable_ids(
    old_df: DataFrame,
    new_df: DataFrame,
    id_column: str,
    natural_key: str,
    table_name: str,
) -> None:
    """Validate that ids map one-to-one to integer natural keys and all old pairs are preserved.

    Given the id's word and the key's word, a pair is identified by the id's bit and its offset
    from the key's bit. A run of sequentially numbered keys is therefore compared as one row.
    """
    for column in (id_column, natural_key):
        require_primary_key(new_df, [column], table_name)
    group_keys = {
        "ids_from": get_word_index(id_column),
        "keys_from": get_word_index(natural_key),
        "distance": get_bit_position(id_column) - get_bit_position(natural_key),
    }
    bit_mask = get_bit_mask(id_column)
    empty_mask = F.lit(0)
    combined_df = old_df.select(*group_keys.values(), bit_mask, empty_mask).union(
        new_df.select(*group_keys.values(), empty_mask, bit_mask)
    )
    missing_count = F.expr("bit_count(bit_or(old) & ~bit_or(new))").alias("lost")
    counts_df = (
        combined_df.toDF(*group_keys, "old", "new")
        .groupBy(*group_keys)
        .agg(missing_count)
    )
    violations = counts_df.where("lost > 0").select(
        F.shiftleft("ids_from", 6).alias("ids_from"), "lost"
    )
    require_no_rows(
        violations, f"{table_name} has lost or changed values of {id_column}"
    )


def count_key_references(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return one row per distinct child key, with its ``child_rows`` and ``has_parent``.

    Both DataFrames must contain only the key columns, in the same order. They are unioned and
    grouped rather than joined, so hot and null keys are pre-aggregated before the only shuffle.
    """
    children = child_keys.selectExpr("*", "1 as child_rows", "false as has_parent")
    parents = parent_keys.dropna().selectExpr(
        "*", "0 as child_rows", "true as has_parent"
    )
    return (
        children.union(parents)
        .groupBy(*child_keys.columns)
        .agg(
            F.sum("child_rows").alias("child_rows"),
            F.bool_or("has_parent").alias("has_parent"),
        )
        .where("child_rows > 0")
    )


def find_orphan_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null child keys that have no matching parent."""
    reference_counts = count_key_references(
        children.select(key).dropna(), parents.select(key)
    )
    return reference_counts.where(~F.col("has_parent")).select(key)


def require_foreign_key(
    children: DataFrame, parents: DataFrame, key: str, table_name: str
) -> None:
    """Raise an ``IntegrityError`` if a non-null child key has no matching parent."""
    orphans = find_orphan_keys(children, parents, key)
    require_no_rows(orphans, f"{table_name} has rows whose {key} is unknown")


def filter_by_keys(keys_df: DataFrame, large_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``large_df`` to ``keys_df``, which should be small and materialised or cached.

    ``large_df`` is not shuffled unless ``keys_df`` has too many distinct keys to broadcast.
    """
    return lookup_join(large_df, keys_df.select(key).distinct(), key, "left_semi")


def flag_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add ``is_orphan``, true for non-null keys with no parent. Parent keys must be unique."""
    parent_keys = parents.select(key, F.lit(True).alias("_known"))
    joined_df = skew_join(children, parent_keys, key, "left")
    is_orphan = F.col(key).isNotNull() & F.col("_known").isNull()
    return joined_df.select(*children.columns, is_orphan.alias("is_orphan"))
