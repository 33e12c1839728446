"""Primary and foreign key checks on the raw source tables, before any repairs."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import union_all
from starmart.operators.keys import any_null, count_key_references, find_key_violations
from starmart.operators.sizes import limit_task_size
from starmart.schemas import (
    ID,
    ITEM_AND_PAGE_FOREIGN_KEYS,
    PURCHASE_KEY,
    SOURCE_FOREIGN_KEYS,
    SOURCE_TABLES,
    STAR_FOREIGN_KEYS,
    USER_EXTRACTS,
    ForeignKey,
    TableSpec,
)
from starmart.sinks.scratch import Scratch
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop

TableReader = Callable[[TableSpec], DataFrame]


def report_key_violations(
    key_name: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return null or duplicate values of a one- or two-column key as ``key_1`` and ``key_2``."""
    second_key = F.col(key[1]) if len(key) > 1 else F.lit(None).cast(ID)
    return find_key_violations(df, key).select(
        F.lit(key_name).alias("key_name"),
        F.col(key[0]).alias("key_1"),
        second_key.alias("key_2"),
        "row_count",
        "problem",
    )


def source_key_violations(shop: Shop) -> DataFrame:
    """Return the primary key violations of all source tables."""
    return union_all(
        report_key_violations(spec.name, shop.table(spec), spec.key)
        for spec in SOURCE_TABLES
    )


def profile_foreign_keys(read: TableReader, links: Sequence[ForeignKey]) -> DataFrame:
    """Return one row per foreign key with counts of null, orphaned and dependent child rows."""
    references = union_all(
        _count_foreign_key_references(read, fk, index) for index, fk in enumerate(links)
    )
    child_rows = F.col("child_rows")
    is_null = F.col("is_null")
    has_parent = F.col("has_parent")
    counts = references.groupBy("link").agg(
        F.sum(child_rows).alias("child_rows"),
        F.sum(F.when(is_null, child_rows)).alias("null_rows"),
        F.sum(F.when(~is_null & ~has_parent, child_rows)).alias("orphan_rows"),
        F.sum(F.when(has_parent, child_rows)).alias("dependent_rows"),
        F.count_if(has_parent).alias("referenced_keys"),
    )
    metadata = {
        "link": list(range(len(links))),
        "link_name": [fk.name for fk in links],
        "parent_table": [fk.parent.name for fk in links],
        "child_table": [fk.child.name for fk in links],
        "child_column": [", ".join(fk.child_columns) for fk in links],
    }
    metadata_df = references.sparkSession.createDataFrame(pa.table(metadata))
    return metadata_df.join(counts, "link", "left").fillna(0)


def _count_foreign_key_references(
    read: TableReader, fk: ForeignKey, index: int
) -> DataFrame:
    references = count_key_references(
        read(fk.child).select(*fk.child_columns),
        read(fk.parent).select(*fk.parent_columns),
    )
    is_null = any_null(fk.child_columns).alias("is_null")
    return references.select(
        F.lit(index).alias("link"), is_null, "has_parent", "child_rows"
    )


def foreign_key_report(
    read: TableReader, links: Sequence[ForeignKey] = SOURCE_FOREIGN_KEYS
) -> DataFrame:
    """Count total, null and orphaned child rows per foreign key. Nulls are not violations."""
    return profile_foreign_keys(read, links).select(
        "link_name", "child_rows", "null_rows", "orphan_rows"
    )


def dependents_report(read: TableReader, links: Sequence[ForeignKey]) -> DataFrame:
    """Count matched child rows and distinct referenced parent keys per foreign key."""
    return profile_foreign_keys(read, links).select(
        "parent_table",
        "child_table",
        "child_column",
        "dependent_rows",
        "referenced_keys",
    )


def _resolve_foreign_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> tuple[TableReader, list[ForeignKey]]:
    """Return a source and warehouse table reader, and the foreign keys whose tables both exist."""
    shop = Shop(spark, source_dir)
    warehouse = Store(spark, warehouse_dir or source_dir)

    def read(spec: TableSpec) -> DataFrame:
        return (
            shop.table(spec) if spec in SOURCE_TABLES else warehouse.table(spec).read()
        )

    def table_exists(spec: TableSpec) -> bool:
        return spec in SOURCE_TABLES or warehouse.table(spec).exists()

    foreign_keys = SOURCE_FOREIGN_KEYS + (
        STAR_FOREIGN_KEYS + ITEM_AND_PAGE_FOREIGN_KEYS if warehouse_dir else ()
    )
    return read, [
        fk for fk in foreign_keys if table_exists(fk.child) and table_exists(fk.parent)
    ]


def _materialize_report(
    build_report: Callable[[TableReader, Sequence[ForeignKey]], DataFrame],
    read: TableReader,
    links: Sequence[ForeignKey],
) -> DataFrame:
    """Materialize a small report under a task size limit so no task holds too many keys."""
    specs = {spec for fk in links for spec in (fk.child, fk.parent)}
    with limit_task_size(*map(read, specs)):
        return Scratch("link-report").write(build_report(read, links))


def run_check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List null or duplicate keys in the sources, the user extracts and the purchase grain."""
    shop = Shop(spark, source_dir)
    return union_all(
        [
            source_key_violations(shop),
            report_key_violations(
                USER_EXTRACTS.name, shop.table(USER_EXTRACTS), ["user_id"]
            ),
            report_key_violations("purchase_pair", shop.items, PURCHASE_KEY),
        ]
    )


def run_check_foreign_keys(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Count orphaned child rows per foreign key in the sources and, optionally, a warehouse."""
    return _materialize_report(
        foreign_key_report, *_resolve_foreign_keys(spark, source_dir, warehouse_dir)
    )


def run_foreign_key_dependents(
    spark: SparkSession,
    source_dir: str,
    *,
    parent_table: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report references to the primary key of one or all tables, ahead of a drop or rebuild.

    If ``warehouse_dir`` is set, its dimension and fact tables are included.
    """
    read, links = _resolve_foreign_keys(spark, source_dir, warehouse_dir)
    links = [
        fk
        for fk in links
        if fk.parent_columns == fk.parent.key and parent_table in (None, fk.parent.name)
    ]
    if not links:
        raise ValueError(
            f"no declared link names the key of {parent_table} in the given folders"
        )
    return _materialize_report(dependents_report, read, links)
