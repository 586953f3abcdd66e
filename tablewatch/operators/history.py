"""SCD Type 2 history tables: one row per key and period in which its tracked columns did not change.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive) and is open while ``valid_to`` is null.
Stored histories may be corrupt, so nothing here assumes that a key has exactly one open version.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.casts import cast_timestamp
from tablewatch.functions.columns import ColumnOrName
from tablewatch.functions.identity import version_id
from tablewatch.functions.times import time_literal
from tablewatch.operators.keyed import join_on_keys, union_all
from tablewatch.operators.runs import IS_FIRST_RUN, LAST_ROW, NEXT_RUN, collapse_runs
from tablewatch.operators.series import SLICE_ID, assign_single_slice
from tablewatch.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, lookup_join
from tablewatch.workspace import materialize

IS_RECORDED = "is_recorded"


def get_open_versions(history: DataFrame) -> DataFrame:
    """Return the versions whose ``valid_to`` is null."""
    return history.filter(F.isnull("valid_to"))


def get_closed_versions(history: DataFrame) -> DataFrame:
    """Return the versions whose ``valid_to`` is set. Later snapshots never modify them."""
    return history.filter(F.isnotnull("valid_to"))


def with_version_columns(
    df: DataFrame, keys: Sequence[str], valid_from: ColumnOrName, valid_to: ColumnOrName
) -> DataFrame:
    """Add the four SCD2 metadata columns, treating each row as a new version."""
    start = cast_timestamp(valid_from)
    end = cast_timestamp(valid_to)
    return df.withColumns(
        {
            "scd_id": version_id(keys, start),
            "updated_at": start,
            "valid_from": start,
            "valid_to": end,
        }
    )


def history_from_log(
    df: DataFrame, keys: Sequence[str], check_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Build an SCD2 history from a log, keeping each key's first row and every row that differs from the previous one.

    The states A, B, A produce three versions. Columns outside ``check_cols`` come from the version's first row.
    Ties on key and time keep the greatest row, comparing columns in order. String times are cast to timestamps.
    """
    runs = collapse_runs(df, keys, time_col, check_cols)
    return with_version_columns(runs, keys, time_col, F.col(NEXT_RUN)[time_col]).drop(
        IS_FIRST_RUN, LAST_ROW, NEXT_RUN
    )


def detect_changes(
    open_versions: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    check_cols: Sequence[str],
) -> DataFrame:
    """Add ``change_type`` to each source row.

    The value is 'insert' if the key has no open version, 'unchanged' if any open version matches, else 'update'.
    """
    source_with_state = source.withColumn("_state", F.struct(*check_cols))
    open_states = open_versions.select(
        *keys, F.struct(*check_cols).alias("_state"), F.lit("unchanged").alias("_same")
    )
    open_keys = open_versions.select(*keys, F.lit("update").alias("_known"))
    compared = lookup_join(source_with_state, open_states.distinct(), [*keys, "_state"])
    labelled = lookup_join(
        compared, open_keys.distinct(), keys, hot=find_hot_keys(source, keys)
    )
    return labelled.select(
        *source.columns,
        F.coalesce("_same", "_known", F.lit("insert")).alias("change_type")
    )


def flag_recorded(
    df: DataFrame,
    history: DataFrame | None,
    keys: Sequence[str],
    time_col: str,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add ``is_recorded``: true if the key has a version that starts at or after the row's time.

    Flagged rows must be skipped to keep intervals ordered and reruns idempotent. Pass ``hot``
    unless ``df`` has unique keys.
    """
    if history is None:
        return df.withColumn(IS_RECORDED, F.lit(False))
    latest_starts = history.groupBy(*keys).agg(F.max("valid_from").alias("_last_start"))
    is_recorded = F.coalesce(F.col(time_col) <= F.col("_last_start"), F.lit(False))
    return lookup_join(df, latest_starts, keys, hot=hot).select(
        *df.columns, is_recorded.alias(IS_RECORDED)
    )


def merge_versions(
    history: DataFrame,
    first_versions: DataFrame,
    later_versions: DataFrame | None,
    keys: Sequence[str],
    check_cols: Sequence[str],
    keep_closed: bool = True,
) -> DataFrame:
    """Merge new versions into a history: ``first_versions`` has at most one per key, ``later_versions`` the rest.

    An open version that differs from the key's first new version is closed at that version's start. One that matches
    is kept instead of the new version: it retains its id and ``valid_from`` and takes the new ``valid_to``.
    """
    open_versions = get_open_versions(history)
    top_level_cols = [*keys, "valid_from", "valid_to"]
    combined = union_all(
        [
            open_versions,
            first_versions.select(*history.columns, F.lit(True).alias("_is_new")),
        ]
    )
    # Sorts and windows copy a struct as one value, so pack the remaining columns into two structs.
    struct_by_col = {
        name: "_state" if name in check_cols else "_rest"
        for name in history.columns
        if name not in top_level_cols
    }
    state = F.struct(*dict.fromkeys(check_cols))
    untracked = F.struct(*(name for name in struct_by_col if name not in check_cols))
    packed = combined.select(
        *top_level_cols,
        F.isnotnull("_is_new").alias("_is_new"),
        state.alias("_state"),
        untracked.alias("_rest")
    )
    merged = materialize(
        _close_superseded_versions(packed, keys, find_hot_keys(open_versions, keys))
    )
    unpacked = merged.withColumns(
        {name: F.col(struct_col)[name] for name, struct_col in struct_by_col.items()}
    )
    dfs = [
        get_closed_versions(history) if keep_closed else None,
        unpacked,
        later_versions,
    ]
    return union_all(df.select(*history.columns) for df in dfs if df is not None)


def _close_superseded_versions(
    versions: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Set ``valid_to`` on open versions and drop new versions that match an open one.

    A single shuffle co-locates each key's open and new versions. Open versions of hot keys are not shuffled.
    """
    is_new = F.col("_is_new")
    successor = F.when(is_new, F.struct("_state", "valid_from", "valid_to"))
    is_unchanged = ~is_new & F.equal_null("_new._state", "_state")
    end = F.when(is_unchanged, F.col("_new.valid_to")).otherwise(
        F.col("_new.valid_from")
    )
    column_updates = {
        "_same": is_unchanged,
        "valid_to": F.when(is_new, F.col("valid_to")).otherwise(end),
    }

    def close_with_window(df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(SLICE_ID, *keys)
        with_successor = assign_single_slice(df, keys).withColumn(
            "_new", F.first(successor, ignorenulls=True).over(key_window)
        )
        updated = with_successor.withColumns(column_updates).withColumn(
            "_same", F.max("_same").over(key_window)
        )
        return updated.filter(~(is_new & F.col("_same"))).select(*versions.columns)

    def close_with_broadcast_join(df: DataFrame) -> DataFrame:
        # Safe to broadcast: at most one row for each of the few hot keys.
        new_versions = materialize(df.filter(is_new))
        successors = F.broadcast(new_versions.select(*keys, successor.alias("_new")))
        updated = join_on_keys(
            df.filter(~is_new), successors, keys, "left"
        ).withColumns(column_updates)
        unchanged_keys = F.broadcast(updated.filter("_same").select(*keys).distinct())
        return updated.select(*versions.columns).unionByName(
            join_on_keys(new_versions, unchanged_keys, keys, "left_anti")
        )

    return hot.route(versions, close_with_window, close_with_broadcast_join)


def snapshot_scd2(
    history: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    check_cols: Sequence[str],
    as_of: datetime | ColumnOrName,
    keep_closed: bool = True,
) -> DataFrame:
    """Apply one SCD2 snapshot from a source with unique keys, as of a run time or a source timestamp column.

    A new key opens a version, and a changed key closes its version and opens another. Unchanged keys, keys absent
    from the source and keys with a version starting at or after ``as_of`` are not modified. ``keep_closed=False``
    omits previously closed versions, for stores that keep them in place.
    """
    is_run_time = isinstance(as_of, datetime)
    start = time_literal(as_of) if is_run_time else as_of
    versions = with_version_columns(source, keys, start, F.lit(None)).filter(
        F.isnotnull("valid_from")
    )
    if history is None:
        return versions
    relevant_history = (
        history.filter(F.col("valid_from") >= start) if is_run_time else history
    )
    pending_versions = materialize(
        flag_recorded(versions, relevant_history, keys, "valid_from").filter(
            ~F.col(IS_RECORDED)
        )
    )
    return merge_versions(
        history, pending_versions, None, keys, check_cols, keep_closed
    )


def repair_versions(
    history: DataFrame, keys: Sequence[str], check_cols: Sequence[str]
) -> DataFrame:
    """Recompute every ``valid_to`` from the ``valid_from`` values and merge consecutive unchanged versions.

    The result has no gaps or overlaps and exactly one open version per key. The repair is idempotent.
    """
    runs = collapse_runs(history, keys, "valid_from", check_cols)
    return runs.withColumn("valid_to", F.col(NEXT_RUN)["valid_from"]).select(
        *history.columns
    )
