"""Replay any number of logged batches in a fixed number of Spark jobs.

The result is equivalent to staging, upserting and snapshotting each batch sequentially.
"""

from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.times import time_literal
from tablewatch.operators.batches import (
    BATCH_END,
    compute_batch_watermarks,
    drop_late_rows,
    filter_pending_rows,
)
from tablewatch.operators.current import (
    drop_superseded,
    get_latest_records,
    get_watermark_literal,
    filter_newer_than,
    upsert_by_key,
)
from tablewatch.operators.history import (
    IS_RECORDED,
    with_version_columns,
    flag_recorded,
    merge_versions,
)
from tablewatch.operators.runs import IS_FIRST_RUN, LAST_ROW, NEXT_RUN, collapse_runs
from tablewatch.operators.skew import HotKeys, find_hot_keys
from tablewatch.operators.staging import (
    AllowList,
    truncate_names,
    filter_monitored,
    stage_log_rows,
)
from tablewatch.schemas import (
    ANALYZED_AT,
    BATCH_ID,
    CURRENT_COLUMNS,
    HISTORY_COLUMNS,
    NAME_COLUMNS,
    TRACKED_COLUMNS,
    VOLATILE_COLUMNS,
)
from tablewatch.workspace import materialize

_UNTRACKED_COLUMNS = (ANALYZED_AT, *VOLATILE_COLUMNS)
# Tracked columns that follow the volatile ones in tie-break order, so packing them into a struct preserves that order.
_DETAIL_COLUMNS = tuple(name for name in TRACKED_COLUMNS if name != "table_id")


class ReplayResult(NamedTuple):
    """The current and history tables after a replay."""

    current: DataFrame
    history: DataFrame


def get_accepted_rows(
    log: DataFrame, current: DataFrame | None, allow_list: AllowList
) -> DataFrame:
    """Return the staged rows, with batch ids, that pass the watermark when pending batches are replayed in order."""
    watermark = get_watermark_literal(current, ANALYZED_AT)
    batch_watermarks = compute_batch_watermarks(
        filter_pending_rows(log, watermark), allow_list
    )
    return stage_log_rows(
        drop_late_rows(filter_monitored(log, allow_list), batch_watermarks, watermark),
        keep=[BATCH_ID],
    )


def replay_current(
    log: DataFrame, current: DataFrame | None, allow_list: AllowList
) -> DataFrame:
    """Apply all pending batches to the current table without maintaining a history."""
    candidates = drop_superseded(
        get_accepted_rows(log, current, allow_list).drop(BATCH_ID),
        NAME_COLUMNS,
        ANALYZED_AT,
    )
    latest = get_latest_records(candidates, NAME_COLUMNS, ANALYZED_AT)
    return (
        latest
        if current is None
        else upsert_by_key(current, materialize(latest), NAME_COLUMNS)
    )


def replay_batches(
    log: DataFrame,
    current: DataFrame | None,
    history: DataFrame | None,
    allow_list: AllowList,
    *,
    marks: DataFrame | None = None,
    until: datetime | None = None,
    keep_closed: bool = True,
) -> ReplayResult:
    """Apply all batches after the current table's watermark to both tables, keeping every intermediate version.

    Versions start at the observation time rather than the run time, so results are deterministic. The history may
    be behind or ahead of the current table, for example after a failure between the two writes.

    ``marks``, from ``compute_batch_watermarks``, overrides the default order by earliest time after the watermark.
    ``until`` stops after the last batch that ends at or before that time. ``keep_closed=False`` omits previously
    closed versions from the returned history.
    """
    watermark = get_watermark_literal(current, ANALYZED_AT)
    pending = filter_pending_rows(log, watermark)
    monitored = filter_monitored(pending, allow_list)
    accepted = drop_late_rows(
        monitored,
        compute_batch_watermarks(pending, allow_list) if marks is None else marks,
    )
    if until is not None:
        accepted = accepted.filter(F.col(BATCH_END) <= time_literal(until))
    hot = find_hot_keys(truncate_names(monitored), NAME_COLUMNS)
    newer_history = _get_history_after_watermark(history, watermark)
    observations = flag_recorded(
        stage_log_rows(accepted, keep=[BATCH_END]),
        newer_history,
        NAME_COLUMNS,
        ANALYZED_AT,
        hot,
    )
    if current is not None:
        observations = observations.unionByName(_build_baseline_batch(current, history))
    versions = _build_versions(observations, hot)
    updated_current = _update_current(
        current, versions, watermark, is_history_ahead=newer_history is not None
    )
    return ReplayResult(
        updated_current, _update_history(history, versions, keep_closed)
    )


def _build_versions(observations: DataFrame, hot: HotKeys) -> DataFrame:
    """Build one version per run of equal state, with its last row, so one shuffle of the log yields both tables.

    Sorts and windows copy rows column by column but structs as one value, so most columns are packed into two structs.
    """
    key = F.struct(*NAME_COLUMNS, IS_RECORDED).alias("_key")
    details = F.struct(*_DETAIL_COLUMNS).alias("_details")
    packed = observations.select(
        key, BATCH_END, "table_id", *_UNTRACKED_COLUMNS, details
    )
    state_cols = ["table_id", "_details"]
    name_cols = [f"_key.{name}" for name in NAME_COLUMNS]
    hot = replace(hot, keys=name_cols)
    runs = collapse_runs(
        packed,
        ["_key"],
        BATCH_END,
        state_cols,
        prefer=[ANALYZED_AT],
        peek=_UNTRACKED_COLUMNS,
        hot=hot,
    )
    versions = with_version_columns(
        runs, name_cols, ANALYZED_AT, F.col(NEXT_RUN)[ANALYZED_AT]
    ).drop(NEXT_RUN, BATCH_END)
    return (
        materialize(versions)
        .select("_key.*", "_details.*", "*")
        .drop("_key", "_details")
    )


def _get_history_after_watermark(
    history: DataFrame | None, watermark: Column | None
) -> DataFrame | None:
    """Return versions after the watermark, as only they can cover an accepted row. Usually None, which skips a join."""
    newer_history = (
        None if history is None else filter_newer_than(history, "valid_from", watermark)
    )
    return None if newer_history is None or newer_history.isEmpty() else newer_history


def _build_baseline_batch(current: DataFrame, history: DataFrame | None) -> DataFrame:
    """Convert the current table into an initial batch, in case its rows are missing from the history."""
    baseline = get_latest_records(current, NAME_COLUMNS, ANALYZED_AT).withColumn(
        BATCH_END, F.col(ANALYZED_AT)
    )
    return materialize(flag_recorded(baseline, history, NAME_COLUMNS, ANALYZED_AT))


def _update_history(
    history: DataFrame | None, versions: DataFrame, keep_closed: bool
) -> DataFrame:
    new_versions = versions.filter(~F.col(IS_RECORDED))
    if history is None:
        return new_versions.select(*HISTORY_COLUMNS)
    return merge_versions(
        history,
        new_versions.filter(IS_FIRST_RUN),
        new_versions.filter(~F.col(IS_FIRST_RUN)),
        NAME_COLUMNS,
        TRACKED_COLUMNS,
        keep_closed,
    )


def _update_current(
    current: DataFrame | None,
    versions: DataFrame,
    watermark: Column | None,
    is_history_ahead: bool,
) -> DataFrame:
    """Upsert each table's last row after the watermark.

    Deduplication is only needed when the history is ahead, which can split a table's rows into two series.
    """
    last_rows = versions.filter(F.isnull("valid_to")).withColumns(
        {name: F.col(LAST_ROW)[name] for name in _UNTRACKED_COLUMNS}
    )
    updates = filter_newer_than(
        last_rows.select(*CURRENT_COLUMNS), ANALYZED_AT, watermark
    )
    latest = (
        get_latest_records(updates, NAME_COLUMNS, ANALYZED_AT)
        if is_history_ahead
        else updates
    )
    return upsert_by_key(
        current, latest if current is None else materialize(latest), NAME_COLUMNS
    )
