"""Queries that read, audit and maintain the stored SCD Type 2 history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.operators.intervals import versions_as_of
from tablewatch.operators.keyed import union_all
from tablewatch.plans import upkeep
from tablewatch.profiling.stored_order import with_file_position
from tablewatch.queries.inputs import allow_list, load, create_seeded_store
from tablewatch.queries.refresh import REFRESH_AT
from tablewatch.reports import audit, versions
from tablewatch.schemas import HISTORY_COLUMNS, NAME_COLUMNS, VOLATILE_COLUMNS
from tablewatch.sources.allow_list import with_schemas

AS_OF = datetime(2025, 2, 15, 12)
DIFF_FROM = datetime(2025, 2, 1)
DIFF_TO = datetime(2025, 3, 1)
RETAIN_AFTER = datetime(2025, 2, 10)
RESTORE_POINT = datetime(2025, 2, 20, 12)
ADDED_SCHEMAS = ("scratch", "sandbox")


def history_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the version of each table that was valid at ``as_of``."""
    return versions_as_of(load(spark, data_dir, "stored_history"), NAME_COLUMNS, as_of)


def history_diff_between_times(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = DIFF_FROM,
    later: datetime = DIFF_TO,
) -> DataFrame:
    """Return the tables whose state differs between two timestamps, with the columns that changed."""
    return versions.diff_between(
        load(spark, data_dir, "stored_history"), earlier, later
    )


def history_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history as a column-level change feed with old and new values."""
    return versions.get_column_changes(load(spark, data_dir, "stored_history"))


def history_daily_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's table count and total size at the end of every day."""
    return versions.compute_daily_storage(load(spark, data_dir, "stored_history"))


def history_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's change frequency and version duration, to identify what drives history growth."""
    return versions.compute_change_rates(load(spark, data_dir, "stored_history"))


def risk_events_with_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged risk events with the table's size and distribution style as of the event time."""
    return versions.summarize_risk_events(
        load(spark, data_dir, "stats_log"), load(spark, data_dir, "stored_history")
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables whose history violates SCD Type 2 constraints, with a count per violation type."""
    return audit.find_integrity_violations(load(spark, data_dir, "stored_history"))


def reconcile_current_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables whose stored current rows do not match their open history versions."""
    return audit.find_current_history_mismatches(
        load(spark, data_dir, "stored_current"), load(spark, data_dir, "stored_history")
    )


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the history with gaps, overlaps and redundant versions removed."""
    return upkeep.repair(spark, create_seeded_store(spark, data_dir))


def recluster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the history sorted by ``valid_to`` and name, with each row's file and row number."""
    return with_file_position(
        upkeep.recluster(spark, create_seeded_store(spark, data_dir))
    )


def archive_old_versions(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETAIN_AFTER
) -> DataFrame:
    """Archive versions closed at or before ``cutoff`` and return all versions, labeled 'archive' or 'active'."""
    archived, active = upkeep.archive(
        spark, create_seeded_store(spark, data_dir), cutoff
    )
    stores = {"archive": archived, "active": active}
    return union_all(
        df.withColumn("store_name", F.lit(name)) for name, df in stores.items()
    )


def roll_back_runs(
    spark: SparkSession, data_dir: str, restore_point: datetime = RESTORE_POINT
) -> DataFrame:
    """Roll back all runs since ``restore_point`` and return the rows of the 'history' and 'current' tables."""
    tables = upkeep.roll_back(
        spark, create_seeded_store(spark, data_dir), restore_point
    )
    combined = union_all(
        getattr(tables, name).withColumn("store_name", F.lit(name))
        for name in ("history", "current")
    )
    return combined.select(*HISTORY_COLUMNS, *VOLATILE_COLUMNS, "store_name")


def apply_allow_list_change(
    spark: SparkSession,
    data_dir: str,
    added: Sequence[str] = ADDED_SCHEMAS,
    now: datetime | None = REFRESH_AT,
) -> DataFrame:
    """Return the up-to-date history after backfilling added schemas from the log and retiring unlisted ones."""
    log = load(spark, data_dir, "stats_log")
    old_allow_list = allow_list(spark, data_dir)
    new_allow_list = with_schemas(old_allow_list, "added", added)
    return upkeep.change_allow_list(
        log, create_seeded_store(spark, data_dir), old_allow_list, new_allow_list, now
    ).history
