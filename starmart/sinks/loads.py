"""Idempotent table load patterns that can be rerun without duplicating rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.errors import IntegrityError
from starmart.operators.changes import count_differences, diff
from starmart.operators.id_sets import build_id_bitmap, outside_set
from starmart.operators.keys import require_primary_key
from starmart.operators.numbering import add_surrogate_ids
from starmart.schemas import ID
from starmart.sinks.scratch import Scratch
from starmart.sinks.tables import Check, Table


def make_primary_key_check(table: Table) -> Check:
    """Return a check that fails if the written rows have null or duplicate primary keys."""
    return lambda df: require_primary_key(df, table.key, table.location)


def make_row_count_check(table: Table, expected_count: int) -> Check:
    """Return a check that fails unless exactly ``expected_count`` rows were written."""

    def check(df: DataFrame) -> None:
        if (actual_count := df.count()) != expected_count:
            raise IntegrityError(
                f"{table.location} got {actual_count} rows instead of {expected_count}"
            )

    return check


def read_or_create(table: Table, initial_df: DataFrame) -> DataFrame:
    """Read the table, first creating it from ``initial_df`` if it does not exist."""
    return table.read() if table.exists() else table.replace(initial_df)


def find_new_rows(table: Table, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in the table. ``df`` must have one row per key."""
    if not table.exists():
        return df
    existing_keys = table.read().select(*key_cols)
    if [
        side.schema[name].dataType for side in (df, existing_keys) for name in key_cols
    ] == [ID, ID]:
        return outside_set(
            df, key_cols[0], build_id_bitmap(existing_keys.dropna(), key_cols[0])
        )
    return df.join(existing_keys, list(key_cols), "left_anti").select(*df.columns)


def get_max_id(table: Table, column: str) -> int:
    """Return the maximum value of an id column in the table, or 0 if there is none."""
    return (table.read().agg(F.max(column)).first()[0] or 0) if table.exists() else 0


def append_missing(
    table: Table, df: DataFrame, check: Check | None = None
) -> DataFrame:
    """Append and return the rows with new keys, leaving existing rows unchanged."""
    return table.append(find_new_rows(table, df, table.key), check=check)


def synchronize(table: Table, df: DataFrame) -> None:
    """Update the table to match ``df``, skipping the write if nothing changed.

    A table with a primary key has only the changes merged in; one without is fully overwritten.
    """
    if not table.exists():
        table.replace(df)
    elif table.key:
        with Scratch("differences") as scratch:
            changes = scratch.write(diff(table.read(), df, table.key))
            if not changes.isEmpty():
                table.merge(changes)
    else:
        counts = count_differences(table.read(), df).first()
        if counts.rows_added or counts.rows_removed:
            table.replace(df)


def append_with_surrogate_ids(
    table: Table,
    df: DataFrame,
    natural_key: str,
    *,
    keys_within: DataFrame | None = None,
    check: Check | None = None,
) -> DataFrame:
    """Append rows with new natural keys, assigning surrogate ids above the current maximum.

    The id column is the table's primary key. It is validated before the rows are committed.
    """
    (id_column,) = table.key
    rows_with_ids = add_surrogate_ids(
        find_new_rows(table, df, [natural_key]),
        id_column,
        natural_key,
        get_max_id(table, id_column),
        keys_within=keys_within,
    )

    def validate_written_rows(written_df: DataFrame) -> None:
        require_primary_key(written_df, table.key, table.location)
        if check:
            check(written_df)

    return table.append(rows_with_ids, check=validate_written_rows)


def update_by_natural_key(table: Table, df: DataFrame, natural_key: str) -> None:
    """Update existing rows from ``df`` by natural key, preserving their surrogate ids."""
    existing = table.read()
    updates = df.join(existing.select(natural_key, *table.key), natural_key)
    table.merge(diff(existing, updates, table.key, deletes=False))
