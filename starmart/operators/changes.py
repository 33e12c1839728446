"""Change data capture between two snapshots of a keyed table. Key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.id_sets import WORD, build_id_bitmap

CHANGE_TYPE = "change_type"
INSERT = "insert"
UPDATE = "update"
UPSERT = "upsert"
DELETE = "delete"


def diff(
    old_df: DataFrame,
    new_df: DataFrame,
    key_columns: Sequence[str],
    *,
    deletes: bool = True,
) -> DataFrame:
    """Return the changes that turn ``old_df`` into ``new_df``, each with its ``change_type``.

    Inserts and updates carry the new values and deletes carry nulls. If ``deletes`` is false, keys
    missing from ``new_df`` are ignored, so ``new_df`` may be a partial extract.
    """
    value_columns = [name for name in new_df.columns if name not in key_columns]

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *key_columns, F.struct(*value_columns).alias(f"_{side}")
        ).alias(side)

    joined_df = pack_values(new_df, "new").join(
        pack_values(old_df, "old"),
        _build_join_conditions(key_columns),
        "full" if deletes else "left",
    )
    old_values = F.col("_old")
    new_values = F.col("_new")
    change_type = (
        F.when(old_values.isNull(), INSERT)
        .when(new_values.isNull(), DELETE)
        .otherwise(UPDATE)
    )
    return joined_df.where(~new_values.eqNullSafe(old_values)).select(
        *[F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in key_columns],
        "_new.*",
        change_type.alias(CHANGE_TYPE),
    )


def count_differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare full rows and return one row with the new, added and removed row counts."""
    combined_df = new_df.withColumn("_sign", F.lit(1)).unionByName(
        old_df.withColumn("_sign", F.lit(-1))
    )
    counts_df = combined_df.groupBy(*new_df.columns).agg(
        F.count_if(F.col("_sign") > 0).alias("_now"), F.sum("_sign").alias("_net")
    )
    net_change = F.col("_net")
    metrics = {
        "row_count": F.col("_now"),
        "rows_added": net_change,
        "rows_removed": -net_change,
    }
    return counts_df.agg(
        *[
            F.coalesce(F.sum(F.when(n > 0, n)), F.lit(0)).alias(name)
            for name, n in metrics.items()
        ]
    )


def count_id_differences(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Compute ``count_differences`` for one column of unique integer ids, using bitmaps."""
    old_bitmap = build_id_bitmap(old_df, key).toDF(WORD, "was")
    new_bitmap = build_id_bitmap(new_df, key).toDF(WORD, "now")
    bit_exprs = {
        "row_count": "now",
        "rows_added": "now & ~was",
        "rows_removed": "was & ~now",
    }
    count_exprs = [
        f"coalesce(sum(bit_count({expr})), 0) as {name}"
        for name, expr in bit_exprs.items()
    ]
    return (
        old_bitmap.join(new_bitmap, WORD, "full")
        .fillna({"was": 0, "now": 0})
        .selectExpr(*count_exprs)
    )


def mark_as_upserts(df: DataFrame) -> DataFrame:
    """Set the change type of every row to upsert."""
    return df.withColumn(CHANGE_TYPE, F.lit(UPSERT))


def apply_changes(
    df: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Merge ``changes`` into ``df``. There must be at most one change per key."""
    unchanged_df = df.alias("old").join(
        changes.alias("new"), _build_join_conditions(key_columns), "left_anti"
    )
    return unchanged_df.unionByName(
        changes.where(F.col(CHANGE_TYPE) != DELETE).select(*df.columns)
    )


def _build_join_conditions(key_columns: Sequence[str]) -> list[Column]:
    return [
        F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in key_columns
    ]
