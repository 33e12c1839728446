"""Parquet tables with atomic commits: readers never see a partial write.

Spark writes each batch to a new directory. A small, versioned JSON commit file then lists the
directories that make up the table. The highest version is the current snapshot::

    dim_user/_commits/00000002.json
    dim_user/rows-6f1c.../part-00000.parquet
    dim_user/rows-90ab.../part-00000.parquet

A job that fails before creating its commit file leaves the table unchanged. Committed directories
are immutable, so a job may overwrite the table it is reading. Concurrent writers are not supported.

After ``Table.expose``, a table also lists its current Parquet files, one per line, in
``_symlink_format_manifest/manifest``. Hive and Trino read this symlink manifest format, and any
other tool can pass the paths to its Parquet reader.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from dataclasses import replace as updated
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.errors import SchemaError
from starmart.functions.calendar import to_day, in_month, get_month_bounds
from starmart.operators.changes import CHANGE_TYPE, apply_changes, mark_as_upserts
from starmart.operators.frames import (
    get_first_per_key,
    is_in_null_safe,
    create_empty_df,
    union_all,
)
from starmart.operators.validation import require_schema
from starmart.schemas import COUNT, INT, STRING, TableSpec
from starmart.sinks import files
from starmart.sinks.scratch import create_scratch_dir

logger = logging.getLogger(__name__)

Check = Callable[[DataFrame], None]

YEAR_PARTITION = "calendar_year"
CHANGE_VERSION = "change_version"
MAX_CHANGE_FOLDERS = 32
MAX_ROW_FOLDERS = 16

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteLabel(NamedTuple):
    """An idempotency key that identifies a writer and its batch or run."""

    writer: str
    step: str


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its data directories and the change directories to apply on top by key."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    dated_by: str | None = None
    row_folders: list[str] = field(default_factory=list)
    change_folders: list[str] = field(default_factory=list)
    last_steps: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Written rows that can be validated but are hidden from readers until ``commit`` is called."""

    rows: DataFrame
    commit: Callable[[], None]

    def publish(self, check: Check | None = None) -> DataFrame:
        """Commit and return the staged rows. If ``check`` raises, nothing is committed."""
        if check:
            check(self.rows)
        self.commit()
        return self.rows


class Table:
    """A versioned Parquet table.

    Each write returns the written rows, read back from storage. It accepts an optional ``check``,
    which validates those rows before the commit, and an optional ``label``, which lets a restarted
    job detect that the write was already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.name = location.rsplit("/", 1)[-1]
        self.key = list(key)
        self.dated_by = dated_by
        self.manifest = f"{location}/_symlink_format_manifest/manifest"

    def version(self) -> int:
        """Return the latest version (0 if none), using binary search to avoid listing files."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return files.exists(self.spark, self._commit_file(1))

    def has_label(self, label: WriteLabel) -> bool:
        """Return whether ``label`` matches its writer's latest commit to this table."""
        return self._current().last_steps.get(label.writer) == label.step

    def read(
        self,
        month: str | None = None,
        *,
        years: Collection[int | None] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or an earlier ``version``.

        For a date-partitioned table, ``month`` (YYYY-MM) or ``years`` limits the read to that
        period. A year of ``None`` selects rows with a null date.
        """
        snapshot = self._state(version) if version else self._current()
        if not snapshot.version:
            raise FileNotFoundError(f"no table has been written at {self.location}")
        if month:
            years = [get_month_bounds(month)[0].year]
        df = self._scan_rows(snapshot, snapshot.row_folders, years)
        if snapshot.change_folders:
            changes = self._scan_changes(snapshot, snapshot.change_folders)
            if len(snapshot.change_folders) > 1:
                changes = get_first_per_key(
                    changes, snapshot.key, [F.desc(CHANGE_VERSION)]
                )
            df = apply_changes(df, changes, snapshot.key)
            if years is not None:
                df = df.where(is_in_null_safe(F.year(snapshot.dated_by), years))
        return df.where(in_month(snapshot.dated_by, month)) if month else df

    def draft(self, rows: DataFrame, *, label: WriteLabel | None = None) -> StagedWrite:
        """Stage a full overwrite of the table without committing it."""
        return self._draft_rows(self._emptied(self._current(), rows), rows, label)

    def replace(
        self,
        rows: DataFrame,
        *,
        label: WriteLabel | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Overwrite the table's schema and data."""
        return self.draft(rows, label=label).publish(check)

    def append(
        self,
        rows: DataFrame,
        *,
        label: WriteLabel | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Append rows, or upsert them if changes are pending so the newer rows take precedence.

        At ``MAX_ROW_FOLDERS`` data directories, the smaller half is compacted into one.
        """
        base = self._extended(rows)
        if base.change_folders:
            return self.merge(mark_as_upserts(rows), label=label, check=check).drop(
                CHANGE_TYPE
            )
        written_df = self._draft_rows(base, rows, label).publish(check)
        if len(base.row_folders) + 1 >= MAX_ROW_FOLDERS:
            self._fold_small_folders()
        return written_df

    def merge(
        self,
        changes: DataFrame,
        *,
        label: WriteLabel | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Insert, update and delete rows by key.

        ``changes`` has the table's columns plus ``change_type``, with one row per key. Only the
        changes are written (merge-on-read), until ``MAX_CHANGE_FOLDERS`` triggers a compaction.
        """
        if not self.key:
            raise ValueError(
                f"{self.location} needs a key before changes can be merged into it"
            )
        base = updated(self._extended(changes.drop(CHANGE_TYPE)), key=self.key)
        directory = self._write(
            changes.withColumn(CHANGE_VERSION, F.lit(base.version).cast(COUNT))
        )
        snapshot = updated(base, change_folders=[*base.change_folders, directory])
        written_df = self._scan_changes(snapshot, [directory]).drop(CHANGE_VERSION)
        StagedWrite(written_df, lambda: self._commit(snapshot, label)).publish(check)
        if len(snapshot.change_folders) >= MAX_CHANGE_FOLDERS:
            self.compact()
        return written_df

    def compact(self) -> DataFrame:
        """Rewrite the table as one directory of evenly sized files, with all changes applied."""
        base = updated(self._current(), row_folders=[], change_folders=[])
        return self._draft_rows(base, self.read().hint("rebalance"), None).publish()

    def expose(self) -> None:
        """Write a symlink manifest of the current files. Every later commit refreshes it.

        External tools cannot apply pending changes, so each merge then rewrites the table: only
        the affected year partitions if the key includes the date column, otherwise all of it.
        """
        snapshot = self._current()
        if snapshot.change_folders and snapshot.dated_by in snapshot.key:
            self._rewrite_changed_years(snapshot)
        elif snapshot.change_folders:
            self.compact()
        manifest_text = "".join(
            f"{unquote(file)}\n" for file in sorted(self.read().inputFiles())
        )
        files.update_text(self.spark, self.manifest, manifest_text)

    def renew_manifest(self) -> None:
        """Refresh the manifest if it exists. An interrupted job can leave it one commit behind."""
        if files.exists(self.spark, self.manifest):
            self.expose()

    def folders_in_use(self) -> list[str]:
        """List the current snapshot's directories. Others can be deleted once no job reads them."""
        snapshot = self._current()
        names = dict.fromkeys(
            map(_get_top_level_dir, snapshot.row_folders + snapshot.change_folders)
        )
        return [f"{self.location}/{name}" for name in names]

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:08d}.json"

    def _current(self) -> Commit:
        return self._state(self.version())

    def _state(self, version: int) -> Commit:
        if not version:
            return Commit()
        return Commit(
            **json.loads(files.read_text(self.spark, self._commit_file(version)))
        )

    def _commit(self, snapshot: Commit, label: WriteLabel | None) -> None:
        last_steps = snapshot.last_steps | ({label.writer: label.step} if label else {})
        snapshot = updated(
            snapshot, version=snapshot.version + 1, last_steps=last_steps
        )
        files.create_text(
            self.spark,
            self._commit_file(snapshot.version),
            json.dumps(asdict(snapshot)),
        )
        logger.info("committed version %d of %s", snapshot.version, self.location)
        self.renew_manifest()

    def _fold_small_folders(self) -> None:
        def get_size(directory: str) -> int:
            return files.get_path_stats(self.spark, f"{self.location}/{directory}")[1]

        snapshot = self._current()
        directories = sorted(snapshot.row_folders, key=get_size)
        midpoint = len(snapshot.row_folders) // 2
        df = self._scan_rows(snapshot, directories[:midpoint]).hint("rebalance")
        self._draft_rows(
            updated(snapshot, row_folders=directories[midpoint:]), df, None
        ).publish()

    def _rewrite_changed_years(self, snapshot: Commit) -> None:
        changes = self._scan_changes(snapshot, snapshot.change_folders)
        years = [
            year
            for (year,) in changes.select(F.year(snapshot.dated_by))
            .distinct()
            .collect()
        ]
        stale_partitions = {
            f"{YEAR_PARTITION}={_NULL_PARTITION if y is None else y}" for y in years
        }
        data_files = self._scan_rows(snapshot, snapshot.row_folders).inputFiles()
        partitions = {tuple(unquote(file).split("/")[-3:-1]) for file in data_files}
        unchanged_dirs = sorted(
            f"{directory}/{year}"
            for directory, year in partitions
            if year not in stale_partitions
        )
        base = updated(snapshot, row_folders=unchanged_dirs, change_folders=[])
        self._draft_rows(base, self.read(years=years), None).publish()

    def _emptied(self, snapshot: Commit, rows: DataFrame) -> Commit:
        """Return a snapshot with no directories and the schema of ``rows``."""
        schema = rows.schema.jsonValue()
        return Commit(
            snapshot.version,
            schema,
            self.key,
            self.dated_by,
            last_steps=snapshot.last_steps,
        )

    def _extended(self, rows: DataFrame) -> Commit:
        """Validate ``rows`` against the table schema and return the base snapshot for the write."""
        snapshot = self._current()
        if not snapshot.version:
            return self._emptied(snapshot, rows)
        table_schema = StructType.fromJson(snapshot.schema)
        require_schema(rows, table_schema, self.location)
        if extra_columns := set(rows.columns) - set(table_schema.names):
            raise SchemaError(f"{self.location} has no columns {sorted(extra_columns)}")
        return snapshot

    def _draft_rows(
        self, base: Commit, rows: DataFrame, label: WriteLabel | None
    ) -> StagedWrite:
        directory = self._write(rows, base.dated_by)
        snapshot = updated(base, row_folders=[*base.row_folders, directory])
        return StagedWrite(
            self._scan_rows(snapshot, [directory]),
            lambda: self._commit(snapshot, label),
        )

    def _write(self, rows: DataFrame, dated_by: str | None = None) -> str:
        directory = files.ManagedDirectory(self.spark, self.location, "rows")
        if dated_by:
            # Rebalancing by day coalesces small partitions and splits skewed ones. Sorted files
            # that span few days let date filters skip most of a year using min/max statistics.
            writer = (
                rows.withColumns(
                    {"_day": to_day(dated_by), YEAR_PARTITION: F.year(dated_by)}
                )
                .hint("rebalance", "_day")
                .drop("_day")
                .sortWithinPartitions(YEAR_PARTITION, dated_by)
                .write.partitionBy(YEAR_PARTITION)
            )
        else:
            writer = rows.write
        writer.parquet(directory.location)
        return directory.name

    def _scan(
        self, schema: StructType, directories: Iterable[str], **options: str
    ) -> DataFrame:
        paths = [f"{self.location}/{directory}" for directory in directories]
        return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def _scan_rows(
        self,
        snapshot: Commit,
        directories: Sequence[str],
        years: Collection[int | None] | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        if not directories:
            return create_empty_df(self.spark, schema)
        if not snapshot.dated_by:
            return self._scan(schema, directories)
        schema.add(YEAR_PARTITION, INT)
        df = union_all(
            self._scan(schema, paths, basePath=f"{self.location}/{directory}")
            for directory, paths in groupby(sorted(directories), _get_top_level_dir)
        )
        if years is not None:
            df = df.where(is_in_null_safe(F.col(YEAR_PARTITION), years))
        return df.drop(YEAR_PARTITION)

    def _scan_changes(self, snapshot: Commit, directories: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(snapshot.schema)
            .add(CHANGE_TYPE, STRING)
            .add(CHANGE_VERSION, COUNT)
        )
        return self._scan(schema, directories)


class Store:
    """A folder of tables. Without a location, it is a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(
            location or create_scratch_dir(spark, "store").location
        ).rstrip("/")

    def folder(self, name: str) -> "Store":
        """Return a store rooted at the given subdirectory."""
        return Store(self.spark, f"{self.location}/{name}")

    def table(self, spec: TableSpec | str, key: Sequence[str] = ()) -> Table:
        """Return the table for a ``TableSpec``, or for a name and an optional key."""
        if isinstance(spec, str):
            return Table(self.spark, f"{self.location}/{spec}", key)
        return Table(
            self.spark, f"{self.location}/{spec.name}", spec.key, spec.dated_by
        )

    def tables(self) -> list[Table]:
        """List the committed tables directly under this directory."""
        first_commits = files.glob_paths(
            self.spark, f"{self.location}/*/_commits/{1:08d}.json"
        )
        return [self.table(path.split("/")[-3]) for path in first_commits]

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """Read a table, or return an empty DataFrame with its schema if it does not exist yet."""
        table = self.table(spec)
        return (
            table.read() if table.exists() else create_empty_df(self.spark, spec.schema)
        )


def _get_top_level_dir(name: str) -> str:
    """Return the top-level directory of a commit entry, which may point to one year partition."""
    return name.partition("/")[0]
