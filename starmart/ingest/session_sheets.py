"""Session ingestion from spreadsheets. All cells are strings, and each sheet loads atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import strict_cast, trim_to_null
from starmart.operators.joins import skew_join
from starmart.operators.keys import count_key_references
from starmart.operators.validation import (
    is_valid_row,
    clean_string_columns,
    cast_string_columns,
)
from starmart.schemas import ID, SESSION_ID, SESSION_IMPORTS, SESSIONS
from starmart.sinks.loads import find_new_rows, read_or_create
from starmart.sinks.tables import WriteLabel, Store
from starmart.sources.shop import Shop

SHEET_COLUMN = "sheet_name"


def validate_sheets(
    cleaned_imports: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Validate trimmed imports and return each sheet's row count, bad row count and load status.

    A row is valid if its values conform to the schema and its id is both new and unique across
    all sheets. Valid rows are counted after aggregating by id, which avoids a skewed join back
    to the input on heavily duplicated ids.
    """
    is_valid = F.bool_and(is_valid_row(SESSIONS)) & (F.count("*") == 1)
    valid_counts = (
        cleaned_imports.groupBy(strict_cast(F.col(SESSION_ID), ID).alias(SESSION_ID))
        .agg(F.min(SHEET_COLUMN).alias(SHEET_COLUMN), is_valid.alias("is_sound"))
        .where("is_sound")
        .join(stored_sessions, SESSION_ID, "left_anti")
        .groupBy(SHEET_COLUMN)
        .agg(F.count("*").alias("sound_rows"))
    )
    bad_rows = F.col("row_count") - F.coalesce("sound_rows", F.lit(0))
    row_counts = cleaned_imports.groupBy(SHEET_COLUMN).agg(
        F.count("*").alias("row_count")
    )
    return row_counts.join(valid_counts, SHEET_COLUMN, "left").select(
        SHEET_COLUMN,
        "row_count",
        bad_rows.alias("bad_rows"),
        F.when(bad_rows == 0, "appended").otherwise("rejected").alias("status"),
        F.when(bad_rows == 0, F.col("row_count")).otherwise(0).alias("rows_appended"),
    )


def append_session_batches(store: Store, imports: DataFrame) -> DataFrame:
    """Append valid sheets to the sessions table in one write; log and return validation results.

    Results are committed first, keyed by a hash of the batch, and determine which sheets are
    appended. The load is therefore idempotent: a retry or rerun returns the original results
    without duplicating rows. A loaded sheet resubmitted in a different batch is rejected because
    its ids already exist.
    """
    table = store.table(SESSIONS)
    audit_log = store.table("session_sheet_verdicts")
    row_count, digest = imports.select(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    label = WriteLabel("session_sheets", f"{row_count}-{digest}")
    cleaned_imports = clean_string_columns(imports, keep=(SHEET_COLUMN,))

    def read_logged_results() -> DataFrame:
        return audit_log.read().where(F.col("delivery") == label.step).drop("delivery")

    if not audit_log.exists() or read_logged_results().isEmpty():
        validation_results = validate_sheets(
            cleaned_imports, store.read_or_empty(SESSIONS)
        )
        audit_log.append(validation_results.withColumn("delivery", F.lit(label.step)))
    if not table.has_label(label):
        accepted = (
            read_logged_results()
            .where(F.col("status") == "appended")
            .select(SHEET_COLUMN)
        )
        sessions = skew_join(
            cleaned_imports, accepted, SHEET_COLUMN, "left_semi"
        ).withColumns(cast_string_columns(SESSIONS))
        typed_sessions = sessions.select(*SESSIONS.columns)
        table.append(find_new_rows(table, typed_sessions, table.key), label=label)
    return read_logged_results()


def cast_session_keys(store: Store, imports: DataFrame) -> DataFrame:
    """Cast session ids from strings to numbers in sheets where every non-blank id is castable.

    Those sheets are written to ``retyped_session_imports``; the rest are left unchanged and
    listed in ``refused_sheets``. Returns each row's ``status`` and, if converted, its id.
    """
    string_id = trim_to_null(SESSION_ID)
    numeric_id = strict_cast(string_id, ID)
    is_unconvertible = string_id.isNotNull() & numeric_id.isNull()
    rejected_sheets = store.table("refused_sheets").replace(
        imports.where(is_unconvertible)
        .groupBy(SHEET_COLUMN)
        .agg(F.count("*").alias("unconvertible_rows"))
    )
    joined = skew_join(imports, rejected_sheets, SHEET_COLUMN, "left")
    is_converted = F.col("unconvertible_rows").isNull()
    store.table("retyped_session_imports").replace(
        joined.where(is_converted)
        .withColumn(SESSION_ID, numeric_id)
        .select(*imports.columns)
    )
    status = F.when(is_converted, "converted").when(is_unconvertible, "unconvertible")
    return joined.select(
        "import_row_id",
        SHEET_COLUMN,
        F.when(is_converted, numeric_id).alias(SESSION_ID),
        status.otherwise("held").alias("status"),
    )


def recoverable_orphans(
    imports: DataFrame, pageviews: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count the missing sessions each sheet contains and the orphan pageviews referencing them.

    Sheets that resolve no orphans are omitted. A session is counted for every sheet it appears in.
    """
    orphans = count_key_references(
        pageviews.select(SESSION_ID), sessions.select(SESSION_ID)
    ).where("not has_parent")
    imported_ids = imports.select(
        SHEET_COLUMN, strict_cast(trim_to_null(SESSION_ID), ID).alias(SESSION_ID)
    ).distinct()
    return (
        imported_ids.join(orphans, SESSION_ID)
        .groupBy(SHEET_COLUMN)
        .agg(
            F.count("*").alias("session_count"),
            F.sum("child_rows").alias("pageview_rows"),
        )
    )


def run_append_session_batches(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append imported sheets to the sessions table, seeding it from the source if missing."""
    shop = Shop(spark, source_dir)
    store = Store(spark, output_dir)
    read_or_create(store.table(SESSIONS), shop.sessions)
    return append_session_batches(store, shop.table(SESSION_IMPORTS))


def run_retype_session_keys(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast imported session ids to numbers, rejecting any sheet with an id that fails the cast."""
    imports = Shop(spark, source_dir).table(SESSION_IMPORTS)
    return cast_session_keys(Store(spark, output_dir), imports)


def run_recoverable_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """List sheets containing missing sessions, to be loaded before deleting orphan pageviews."""
    shop = Shop(spark, source_dir)
    return recoverable_orphans(
        shop.table(SESSION_IMPORTS), shop.pageviews, shop.sessions
    )
