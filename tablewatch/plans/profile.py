"""Jobs that profile file-backed tables and record the results."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tablewatch.operators.current import get_latest_records
from tablewatch.operators.history import history_from_log
from tablewatch.operators.replay import ReplayResult
from tablewatch.operators.skew import find_hot_keys, lookup_join
from tablewatch.operators.staging import AllowList
from tablewatch.plans.replay import catch_up, read_pending_log
from tablewatch.plans.store import Store
from tablewatch.profiling.batch import (
    TableSpec,
    collect_table_stats,
    reconcile_with_current,
    compute_daily_stats,
    profile_registered_tables,
)
from tablewatch.schemas import NAME_COLUMNS, OBSERVED_AT
from tablewatch.sources.history_table import read_history, write_history
from tablewatch.sources.log_table import append_observations
from tablewatch.sources.tables import read_table, replace_table
from tablewatch.workspace import materialize


def log_scanned_table_stats(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    store: Store,
    now: datetime | None = None,
    capacity_mb: int | None = None,
) -> None:
    """Scan the tables and append their statistics to the log as one batch."""
    append_observations(collect_table_stats(spark, specs, now, capacity_mb), store.log)


def log_registered_table_stats(
    specs: DataFrame,
    files: DataFrame,
    store: Store,
    now: datetime | None = None,
    capacity_mb: int | None = None,
    listed: DataFrame | None = None,
) -> DataFrame:
    """Profile the registered tables from their file listing, append the results to the log as one batch and return it.

    If ``listed`` (manifest entries) is given, only those tables are logged. The others still count towards their
    database's storage usage. Results are reconciled with the current table, if any; see ``reconcile_with_current``.
    """
    profiles = profile_registered_tables(specs, files, now, capacity_mb)
    if (current := read_table(specs.sparkSession, store.current)) is not None:
        profiles = reconcile_with_current(profiles, specs, current)
    if listed is not None:
        profiles = lookup_join(
            profiles,
            listed.select(*NAME_COLUMNS).distinct(),
            NAME_COLUMNS,
            "semi",
            find_hot_keys(specs, NAME_COLUMNS),
        )
    batch = materialize(profiles)
    append_observations(batch, store.log)
    return batch


def track_listed_tables(
    listed: DataFrame,
    specs: DataFrame,
    files: DataFrame,
    store: Store,
    allow_list: AllowList,
    now: datetime | None = None,
) -> ReplayResult:
    """Log statistics for the file-backed tables listed in a manifest, then replay all pending batches."""
    log_registered_table_stats(specs, files, store, now, listed=listed)
    return catch_up(read_pending_log(specs.sparkSession, store), store, allow_list)


def track_growth(
    specs: DataFrame, files: DataFrame, store: Store, start_date: date, end_date: date
) -> DataFrame:
    """Write the history and latest state of each spec's daily size and visible row count; return the history."""
    keys = ["spec_id"]
    history_table = store.table("growth_history")
    observations = materialize(compute_daily_stats(specs, files, start_date, end_date))
    versions = history_from_log(
        observations, keys, ["size_mb", "estimated_visible_rows"], OBSERVED_AT
    )
    write_history(versions, history_table, keys)
    replace_table(
        get_latest_records(observations, keys, OBSERVED_AT),
        store.table("growth_current"),
    )
    return read_history(specs.sparkSession, history_table)
