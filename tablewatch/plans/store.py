"""Table definitions for a single monitoring deployment."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tablewatch.schemas import (
    CURRENT_COLUMNS,
    HISTORY_COLUMNS,
    LOG_COLUMNS,
    REJECT_COLUMNS,
    Columns,
)
from tablewatch.sources.history_table import register_history
from tablewatch.sources.tables import Table, get_latest_table_version, register_table


@dataclass(frozen=True)
class Store:
    """The location of the jobs' tables: a root directory on shared storage and a catalog namespace.

    To migrate from another tool, set ``current_origin`` and ``history_origin`` to its tables. They are read until
    the first run has written its own copy, and are never modified.
    """

    root: str
    namespace: str | None = "monitoring"
    current_origin: str | None = None
    history_origin: str | None = None

    def table(
        self, name: str, columns: Columns | None = None, origin: str | None = None
    ) -> Table:
        """Return a reference to the named table in this store."""
        return Table(self.root, name, self.namespace, columns, origin)

    def register(self, spark: SparkSession) -> None:
        """Register the existing tables so that a new session without a persistent catalog can read them by name."""
        for table in (self.log, self.rejects, self.current, self.history, self.archive):
            if table.origin or get_latest_table_version(spark, table):
                (register_history if table == self.history else register_table)(
                    spark, table
                )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.table('progress').folder}/{stream_name}"

    @property
    def log(self) -> Table:
        """The append-only log of all observations."""
        return self.table("stats_log", LOG_COLUMNS)

    @property
    def rejects(self) -> Table:
        """Collector lines that failed validation."""
        return self.table("rejected_lines", REJECT_COLUMNS)

    @property
    def batches(self) -> Table:
        """The pending batches, in replay order."""
        return self.table("pending_batches")

    @property
    def staging(self) -> Table:
        """The rows of the latest run, cast and renamed."""
        return self.table("stats_staging", CURRENT_COLUMNS)

    @property
    def current(self) -> Table:
        """The latest state of each monitored table."""
        return self.table("stats_current", CURRENT_COLUMNS, self.current_origin)

    @property
    def history(self) -> Table:
        """The SCD2 history of the tracked columns."""
        return self.table("stats_history", HISTORY_COLUMNS, self.history_origin)

    @property
    def archive(self) -> Table:
        """Versions closed at or before the retention cutoff."""
        return self.table("stats_archive", HISTORY_COLUMNS)
