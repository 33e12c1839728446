"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.sinks.files import ManagedDirectory


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> ManagedDirectory:
    """Return a new managed directory under the shared directory."""
    return ManagedDirectory(spark, get_shared_dir(spark), purpose)


class Scratch:
    """Materializes intermediate results in the shared directory to truncate their lineage.

    This also gives the optimizer accurate size statistics, so small tables are broadcast and
    large ones are not. As a context manager, it deletes the tables when the block succeeds.
    """

    def __init__(self, purpose: str, compression: str | None = None):
        self._purpose = purpose
        self._compression = compression
        self._folders: list[ManagedDirectory] = []

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame backed by the written files."""
        scratch_dir = create_scratch_dir(rows.sparkSession, self._purpose)
        rows.write.parquet(scratch_dir.location, compression=self._compression)
        self._folders.append(scratch_dir)
        return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.location)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next iteration's state, then delete the earlier checkpoints."""
        checkpointed = self.write(rows)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return checkpointed

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        while exc_value is None and self._folders:
            self._folders.pop().remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
