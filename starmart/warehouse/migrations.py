"""Schema migrations for existing tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.calendar import before
from starmart.operators.frames import count_table_rows
from starmart.operators.keys import require_primary_key
from starmart.operators.numbering import add_consecutive_ids
from starmart.operators.validation import converted
from starmart.schemas import FACT_PURCHASED_ITEMS, REFUNDS, TableSpec
from starmart.sinks.loads import (
    get_max_id,
    find_new_rows,
    read_or_create,
    make_row_count_check,
)
from starmart.sinks.scratch import Scratch
from starmart.sinks.tables import Store, Table
from starmart.sources.shop import Shop


def rebuild_table(store: Store, spec: TableSpec) -> DataFrame:
    """Recreate a table with the schema and primary key of ``spec``, preserving every row.

    Rows are staged, validated against the new key and reloaded from the staged copy, which is
    dropped only after the reload. Until then readers see the old table, so an interrupted run
    loses no data.
    """
    table = store.table(spec)
    with Scratch(f"{spec.name}-copy") as scratch:
        staged_df = scratch.write(table.read())
        converted_df = converted(staged_df, spec)
        require_primary_key(converted_df, spec.key, spec.name)
        return table.replace(
            converted_df, check=make_row_count_check(table, staged_df.count())
        )


def add_sequence_column(table: Table, column: str) -> None:
    """Backfill a sequence column in key order, starting at 1, unless it already exists."""
    existing_df = table.read()
    if column not in existing_df.columns:
        (key,) = table.key
        table.replace(add_consecutive_ids(existing_df, column, key))


def append_with_sequence(table: Table, df: DataFrame, column: str) -> DataFrame:
    """Append rows with new keys, continuing the sequence from its maximum in key order."""
    (key,) = table.key
    with Scratch("unnumbered") as scratch:
        new_rows = scratch.write(find_new_rows(table, df, table.key))
        return table.append(
            add_consecutive_ids(new_rows, column, key, get_max_id(table, column))
        )


def run_rebuild_purchase_fact(spark: SparkSession, output_dir: str) -> DataFrame:
    """Migrate the purchase fact to its current schema, with timestamps and a validated key."""
    return rebuild_table(Store(spark, output_dir), FACT_PURCHASED_ITEMS)


def run_number_refunds(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    history_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Maintain a refund register with stable, consecutive sequence numbers.

    A new register is seeded with the refunds created before ``history_before``. They are numbered
    first, and all other refunds continue the sequence.
    """
    register = Store(spark, output_dir).table("refund_register", REFUNDS.key)
    refunds = Shop(spark, source_dir).refunds
    refunds = refunds.select(
        "order_item_refund_id", "created_at", "order_id"
    ).distinct()
    read_or_create(register, refunds.where(before("created_at", history_before)))
    add_sequence_column(register, "refund_number")
    append_with_sequence(register, refunds, "refund_number")
    return register.read()


def run_compact_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Compact a table fragmented by appends or merges into a single plain Parquet directory."""
    return count_table_rows({table: Store(spark, output_dir).table(table).compact()})
