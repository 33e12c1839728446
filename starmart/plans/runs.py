"""Resumable multi-table job runs that skip already committed tables after an interruption."""

import hashlib
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from starmart.schemas import TableSpec
from starmart.session import map_concurrently
from starmart.sinks.loads import make_primary_key_check
from starmart.sinks.tables import WriteLabel, Store

logger = logging.getLogger(__name__)

DataFrameBuilder = Callable[[], DataFrame]


class JobRun:
    """One execution of a job, which completes when its summary table is written.

    Its writes are labelled with the number of completed runs and a hash of its ``inputs``. A
    restarted run therefore skips the tables it already committed, while a run that follows a
    completed one, or whose inputs have changed, rewrites every table.
    """

    def __init__(self, store: Store, summary_name: str, inputs: object):
        self.store = store
        self._summary = store.table(summary_name)
        digest = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
        self.label = WriteLabel(summary_name, f"{self._summary.version() + 1}-{digest}")

    def has_written(self, spec: TableSpec | str) -> bool:
        """Return whether any attempt of this run has committed the table."""
        return self.store.table(spec).has_label(self.label)

    def write_all(
        self,
        builders: Mapping[TableSpec | str, DataFrameBuilder],
        *,
        check_keys: bool = False,
    ) -> dict[str, DataFrame]:
        """Concurrently overwrite the tables this run has not yet committed.

        Returns all requested tables, read back from the store and keyed by name.
        """

        def write_table(spec: TableSpec | str) -> tuple[str, DataFrame]:
            table = self.store.table(spec)
            if self.has_written(spec):
                logger.info(
                    "keeping %s from the attempt that was stopped", table.location
                )
            else:
                key_check = make_primary_key_check(table) if check_keys else None
                table.replace(builders[spec](), label=self.label, check=key_check)
            return table.name, table.read()

        return dict(map_concurrently(self.store.spark, write_table, builders))

    def finish(self, summary: DataFrame) -> DataFrame:
        """Write the summary to mark the run complete, then read it back and return it."""
        return self._summary.replace(summary.hint("rebalance"), label=self.label)
