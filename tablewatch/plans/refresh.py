"""The refresh job: stage one batch of statistics, upsert the current table, and snapshot it into the history.

Each step writes its output before the next begins. A failure stops the run and leaves every table readable.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewatch.functions.times import resolve_run_time
from tablewatch.operators.current import OnDuplicate, get_latest_records, update_current
from tablewatch.operators.history import snapshot_scd2
from tablewatch.operators.staging import (
    AllowList,
    Mode,
    order_by_name,
    select_history_columns,
    stage_table_info,
)
from tablewatch.plans.replay import apply_batches
from tablewatch.plans.store import Store
from tablewatch.schemas import ANALYZED_AT, NAME_COLUMNS, TRACKED_COLUMNS
from tablewatch.sources.catalog import scan_table
from tablewatch.sources.history_table import (
    extend_history,
    read_history_head,
    read_history,
)
from tablewatch.sources.parquet import as_live_view, as_log
from tablewatch.sources.tables import read_table, register_table, replace_table


def stage(
    source: DataFrame,
    store: Store,
    allow_list: AllowList,
    mode: Mode = "live",
    batch_id: int | str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Overwrite the staging table with the monitored rows of the live view or of one logged batch, and return it."""
    return replace_table(
        order_by_name(stage_table_info(source, allow_list, mode, batch_id, now)),
        store.staging,
    )


def upsert_current(
    staged: DataFrame, store: Store, on_duplicate: OnDuplicate = "latest"
) -> DataFrame:
    """Upsert the staged rows newer than the watermark into the current table, and return it."""
    current = read_table(staged.sparkSession, store.current)
    return replace_table(
        update_current(current, staged, NAME_COLUMNS, ANALYZED_AT, on_duplicate),
        store.current,
    )


def snapshot(
    spark: SparkSession, store: Store, now: datetime | None = None
) -> DataFrame:
    """Record the current table's changes in the SCD2 history as of the run time, and return the full history."""
    register_table(spark, store.current)
    current = scan_table(spark, store.current.name, store.namespace)
    source = select_history_columns(
        get_latest_records(current, NAME_COLUMNS, ANALYZED_AT)
    )
    head = read_history_head(spark, store.history)
    extend_history(
        snapshot_scd2(
            head,
            source,
            NAME_COLUMNS,
            TRACKED_COLUMNS,
            resolve_run_time(now),
            keep_closed=False,
        ),
        store.history,
        NAME_COLUMNS,
    )
    return read_history(spark, store.history)


def refresh(
    source: DataFrame,
    store: Store,
    allow_list: AllowList,
    mode: Mode = "live",
    batch_id: int | str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run the stage, upsert and snapshot steps with a shared run time, and return the history."""
    now = resolve_run_time(now)
    upsert_current(stage(source, store, allow_list, mode, batch_id, now), store)
    return snapshot(source.sparkSession, store, now)


def start_monitoring(
    spark: SparkSession,
    log_name: str,
    live_name: str,
    store: Store,
    allow_list: AllowList,
    now: datetime | None = None,
) -> DataFrame:
    """Bootstrap a store from two catalog relations: backfill from the log, then refresh from the live view.

    Both may use the warehouse's native column names and are validated before any write. Returns the history.
    """
    log = as_log(spark.table(log_name))
    live_view = as_live_view(spark.table(live_name))
    apply_batches(log, store, allow_list)
    refresh(live_view, store, allow_list, now=now)
    return spark.table(store.history.qualified_name)
