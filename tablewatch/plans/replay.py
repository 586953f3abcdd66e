"""Jobs that update the stored tables by replaying the observation log.

The current table determines the watermark, so it is always written last. A run that fails between its two writes
is safe to retry: the batches are still pending, and versions that were already written are not duplicated.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.operators.batches import (
    BATCH_NO,
    compute_batch_watermarks,
    find_pending_batches,
    filter_pending_rows,
)
from tablewatch.operators.current import high_water_mark, get_watermark_literal
from tablewatch.operators.history import history_from_log
from tablewatch.operators.replay import ReplayResult, replay_batches, replay_current
from tablewatch.operators.staging import (
    AllowList,
    filter_monitored,
    select_history_columns,
    stage_log_rows,
)
from tablewatch.plans.store import Store
from tablewatch.schemas import ANALYZED_AT, BATCH_ID, NAME_COLUMNS, TRACKED_COLUMNS
from tablewatch.session import even_tasks
from tablewatch.sources.history_table import (
    extend_history,
    read_history_head,
    read_history,
    register_history,
    write_history,
)
from tablewatch.sources.log_table import scan_log
from tablewatch.sources.tables import (
    get_latest_table_version,
    read_table,
    register_table,
    replace_table,
    write_clustered,
)
from tablewatch.workspace import materialize


def discover_batches(log: DataFrame, store: Store) -> DataFrame:
    """Write and return the pending batches in replay order. Without a current table, all batches are pending."""
    pending = find_pending_batches(log, read_table(log.sparkSession, store.current))
    return write_clustered(pending, store.batches, [BATCH_NO])


def read_pending_log(spark: SparkSession, store: Store) -> DataFrame:
    """Read the store's log for a catch-up, pruning loads that end before the watermark date without listing them."""
    current = read_table(spark, store.current)
    watermark = (
        None if current is None else high_water_mark(current, ANALYZED_AT).first()[0]
    )
    return scan_log(spark, store.log, watermark.date() if watermark else date.min)


def catch_up(log: DataFrame, store: Store, allow_list: AllowList) -> ReplayResult:
    """Replay all pending batches, ordered by earliest timestamp after the watermark; return current and history."""
    if _needs_replay(log, store, allow_list):
        commit_current(write_history_ahead(log, store, allow_list), store)
    return _read_stored_tables(log.sparkSession, store)


def backfill(
    log: DataFrame, store: Store, allow_list: AllowList, until: datetime | None = None
) -> ReplayResult:
    """Replay the log's batches, or only those that end by ``until``, and return the current and history tables.

    Unlike ``catch_up``, this orders batches using all their rows, regardless of the watermark. A backfill can
    therefore be run incrementally, or interrupted and resumed, and still give the same result as a single run.
    """
    apply_batches(log, store, allow_list, until)
    return _read_stored_tables(log.sparkSession, store)


def apply_batches(
    log: DataFrame, store: Store, allow_list: AllowList, until: datetime | None = None
) -> None:
    """Perform the writes of ``backfill`` without reading or listing history files outside the head."""
    if _needs_replay(log, store, allow_list):
        commit_current(
            write_history_ahead(
                log, store, allow_list, compute_batch_watermarks(log, allow_list), until
            ),
            store,
        )


def write_history_ahead(
    log: DataFrame,
    store: Store,
    allow_list: AllowList,
    marks: DataFrame | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Write the history as the first step of a replay, and return the uncommitted current table."""
    spark = log.sparkSession
    current = read_table(spark, store.current)
    head = read_history_head(spark, store.history)
    with even_tasks(spark):
        result = replay_batches(
            log, current, head, allow_list, marks=marks, until=until, keep_closed=False
        )
        extend_history(result.history, store.history, NAME_COLUMNS)
    return result.current


def commit_current(current: DataFrame, store: Store) -> None:
    """Write the current table as the second step of a replay, advancing the watermark."""
    replace_table(current, store.current)


def catch_up_without_history(
    log: DataFrame, store: Store, allow_list: AllowList
) -> DataFrame:
    """Replay all pending batches into the current table only, and return it.

    This advances the watermark without recording the changes, so use it only for a store with no history table.
    """
    current = read_table(log.sparkSession, store.current)
    return replace_table(replay_current(log, current, allow_list), store.current)


def rebuild_history(log: DataFrame, store: Store, allow_list: AllowList) -> DataFrame:
    """Overwrite the history with one rebuilt from the log in observation-time order, and return it.

    Batches and the watermark are ignored, so late-arriving rows that a replay would drop are included in order.
    """
    versions = history_from_log(
        stage_log_rows(filter_monitored(log, allow_list)),
        NAME_COLUMNS,
        TRACKED_COLUMNS,
        ANALYZED_AT,
    )
    write_history(
        materialize(select_history_columns(versions)), store.history, NAME_COLUMNS
    )
    return read_history(log.sparkSession, store.history)


def _needs_replay(log: DataFrame, store: Store, allow_list: AllowList) -> bool:
    """Return True if the current or history table is missing, or if any monitored row is pending."""
    spark = log.sparkSession
    if (
        get_latest_table_version(spark, store.history) is None
        or (current := read_table(spark, store.current)) is None
    ):
        return True
    pending = filter_pending_rows(
        filter_monitored(log, allow_list), get_watermark_literal(current, ANALYZED_AT)
    )
    return not pending.filter(F.isnotnull(BATCH_ID)).isEmpty()


def _read_stored_tables(spark: SparkSession, store: Store) -> ReplayResult:
    """Read the current and history tables, ensuring both are registered in this session even after a no-op run."""
    if not spark.catalog.tableExists(store.current.qualified_name):
        register_table(spark, store.current)
    register_history(spark, store.history)
    return ReplayResult(
        read_table(spark, store.current), read_history(spark, store.history)
    )
