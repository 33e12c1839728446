"""Tests for atomic table writes, shared scratch storage and scratch cleanup."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.errors import IntegrityError, SchemaError
from starmart.schemas import DATE, INT, TableSpec
from starmart.sinks import tables
from starmart.sinks.loads import append_missing, make_primary_key_check
from starmart.sinks.scratch import Scratch, get_shared_dir
from starmart.sinks.tables import WriteLabel, Store
from tests.support import bag, create_dataframe, physical_plan, collect_rows

DATED_TABLE_SPEC = TableSpec(
    "dated", {"key": INT, "day": DATE}, key=("key",), dated_by="day"
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_dataframe(spark, "key int, value string", rows)


@pytest.fixture
def changes(spark):
    return lambda *rows: create_dataframe(
        spark, "key int, value string, change_type string", rows
    )


@pytest.fixture
def table(store, pairs):
    table = store.table("pairs", ["key"])
    table.replace(pairs((1, "a"), (2, "b")))
    return table


def test_reading_nonexistent_table_raises(store):
    assert not store.table(DATED_TABLE_SPEC).exists()
    assert store.read_or_empty(DATED_TABLE_SPEC).columns == ["key", "day"]
    with pytest.raises(FileNotFoundError):
        store.table(DATED_TABLE_SPEC).read()


def test_overwriting_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.where("key = 1").withColumn("added", F.lit(0)))
    assert collect_rows(table.read()) == [(1, "a", 0)]
    assert snapshot_df.count() == 2


def test_append_missing_skips_existing_keys(table, pairs):
    batch_df = pairs((1, "other"), (3, "c"))
    assert collect_rows(append_missing(table, batch_df)) == [(3, "c")]
    assert collect_rows(append_missing(table, batch_df)) == []
    assert bag(table.read()) == bag([(1, "a"), (2, "b"), (3, "c")])


@pytest.mark.parametrize(
    "columns", ["key int", "key int, value int", "key int, value string, surplus int"]
)
def test_append_rejects_schema_mismatch(spark, table, columns):
    with pytest.raises(SchemaError):
        table.append(create_dataframe(spark, columns, [(3,)]))


def test_failed_write_or_check_leaves_table_unchanged(table, pairs):
    failing_expr = F.when(F.col("key") == 4, F.raise_error("lost")).otherwise(
        F.col("value")
    )
    with pytest.raises(PySparkException):
        table.replace(
            pairs((3, "c"), (4, "d")).repartition(2).withColumn("value", failing_expr)
        )
    with pytest.raises(IntegrityError):
        table.append(pairs((3, "c"), (3, "d")), check=make_primary_key_check(table))
    assert table.version() == 1
    assert bag(table.read()) == bag([(1, "a"), (2, "b")])


def test_staged_write_cannot_overwrite_concurrent_commit(table, pairs):
    staged_write = table.draft(pairs((8, "slow")))
    table.replace(pairs((9, "fast")))
    with pytest.raises(FileExistsError):
        staged_write.commit()
    assert collect_rows(table.read()) == [(9, "fast")]


def test_later_merges_and_appends_override_earlier_changes(table, pairs, changes):
    table.merge(changes((1, None, "delete"), (2, "x", "update"), (None, "n", "insert")))
    table.merge(changes((2, None, "delete"), (None, "m", "update")))
    assert collect_rows(table.read()) == [(None, "m")]
    table.append(pairs((1, "again")))
    assert bag(table.read()) == bag([(None, "m"), (1, "again")])


def test_accumulated_changes_are_compacted(table, changes, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 2)
    table.merge(changes((1, None, "delete")))
    assert len(table.folders_in_use()) == 2
    table.merge(changes((3, "c", "insert")), label=WriteLabel("stream", "7"))
    (data_dir,) = table.folders_in_use()
    assert bag(table.spark.read.parquet(data_dir)) == bag([(2, "b"), (3, "c")])
    assert table.has_label(WriteLabel("stream", "7"))


def test_repeated_appends_keep_directory_count_bounded(store, spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_ROW_FOLDERS", 4)
    table = store.table("numbers")
    for i in range(20):
        table.append(spark.range(i, i + 1, numPartitions=1))
        assert len(table.folders_in_use()) < 4
        assert table.version() == len(
            list(Path(table.location).glob("_commits/*.json"))
        )
    assert bag(table.read()) == bag(spark.range(20))


def test_manifest_reflects_every_committed_write(table, pairs, changes):
    def read_via_manifest():
        return bag(
            table.spark.read.parquet(*Path(table.manifest).read_text().splitlines())
        )

    table.expose()
    table.append(pairs((3, "c")))
    table.merge(changes((1, None, "delete"), (2, "x", "update")))
    table.draft(pairs((9, "never committed")))
    assert read_via_manifest() == bag([(2, "x"), (3, "c")])
    table.replace(pairs((4, "d")))
    assert read_via_manifest() == bag([(4, "d")])


def test_merge_into_exposed_fact_rewrites_only_affected_year_partitions(spark, store):
    def merge_and_list_files(*rows):
        table.merge(
            create_dataframe(spark, "key int, day date, change_type string", rows)
        )
        return set(Path(table.manifest).read_text().splitlines())

    table = store.table(
        TableSpec("fact", DATED_TABLE_SPEC.columns, key=("key", "day"), dated_by="day")
    )
    table.replace(
        create_dataframe(
            spark, DATED_TABLE_SPEC, [(1, "2022-01-01"), (2, "2023-01-01"), (3, None)]
        )
    )
    table.append(
        create_dataframe(
            spark, DATED_TABLE_SPEC, [(4, "2023-05-05"), (5, "2024-05-05")]
        )
    )
    table.expose()
    initial_files = merge_and_list_files()
    merge_and_list_files((1, "2022-01-01", "delete"), (6, None, "insert"))
    final_files = merge_and_list_files((3, None, "delete"), (7, "2024-06-06", "insert"))

    assert initial_files & final_files == {
        file for file in initial_files if "year=2023/" in file
    }
    for df in (table.read(), spark.read.parquet(*final_files)):
        assert sorted(row.key for row in df.collect()) == [2, 4, 5, 6, 7]
    assert collect_rows(table.read("2023-05")) == [(4, date(2023, 5, 5))]
    active_dirs = {Path(data_dir).name for data_dir in table.folders_in_use()}
    assert active_dirs == {Path(file).parts[-3] for file in final_files}


def test_table_retains_latest_label_per_writer(table, pairs):
    for label in (
        WriteLabel("one", "1"),
        WriteLabel("one", "2"),
        WriteLabel("two", "1"),
        None,
    ):
        table.replace(pairs(), label=label)
    assert table.has_label(WriteLabel("one", "2")) and table.has_label(
        WriteLabel("two", "1")
    )
    assert not table.has_label(WriteLabel("one", "1"))


def test_reading_one_month_prunes_partitions(spark, store):
    table = store.table(DATED_TABLE_SPEC)
    table.replace(
        create_dataframe(
            spark, DATED_TABLE_SPEC, [(1, "2023-06-30"), (2, "2024-06-30"), (3, None)]
        )
    )
    table.append(
        create_dataframe(
            spark, DATED_TABLE_SPEC, [(4, "2024-06-01"), (5, "2024-07-01")]
        )
    )
    june_df = table.read("2024-06")
    assert "= 2024)]" in physical_plan(june_df).split("PartitionFilters")[1]
    assert bag(june_df) == bag([(2, date(2024, 6, 30)), (4, date(2024, 6, 1))])
    assert table.read().count() == 5


def test_store_defaults_to_unique_location_in_shared_dir(spark):
    first_store = Store(spark)
    second_store = Store(spark)
    assert first_store.location != second_store.location
    assert str(Path(first_store.location).parent) == spark.conf.get(
        "spark.checkpoint.dir"
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_keeps_only_latest_state_and_cleans_up_on_success(spark):
    def list_scratch_dirs():
        return list(Path(get_shared_dir(spark)).glob("counting-*"))

    with Scratch("counting") as scratch:
        df = scratch.advance(spark.range(1))
        df = scratch.advance(df.select(F.col("id") + 1))
        assert collect_rows(df) == [(1,)]
        assert len(list_scratch_dirs()) == 1
    assert not list_scratch_dirs()
