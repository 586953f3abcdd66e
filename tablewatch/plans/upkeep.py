"""History maintenance jobs. Each writes a complete new table version and leaves its input unchanged."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.times import time_literal, utc_now
from tablewatch.operators.history import get_open_versions, repair_versions
from tablewatch.operators.keyed import get_max_row_per_key, join_on_keys, union_all
from tablewatch.operators.replay import ReplayResult, replay_batches
from tablewatch.operators.staging import (
    MONITORED,
    AllowList,
    filter_monitored,
    flag_monitored,
    validate_allow_list,
)
from tablewatch.plans.store import Store
from tablewatch.schemas import (
    ANALYZED_AT,
    NAME_COLUMNS,
    TRACKED_COLUMNS,
    VOLATILE_COLUMNS,
)
from tablewatch.sources.allow_list import get_added_schemas
from tablewatch.sources.history_table import read_history, write_history
from tablewatch.sources.tables import append_rows, read_table, replace_table
from tablewatch.workspace import materialize


def recluster(spark: SparkSession, store: Store) -> DataFrame:
    """Compact the history, sorting by ``valid_to`` and name to co-locate open versions."""
    return _rewrite_history(_read_stored_history(spark, store), store)


def repair(spark: SparkSession, store: Store) -> DataFrame:
    """Rewrite the history without gaps, overlaps or redundant versions."""
    repaired = repair_versions(
        _read_stored_history(spark, store), NAME_COLUMNS, TRACKED_COLUMNS
    )
    return _rewrite_history(materialize(repaired), store)


def archive(
    spark: SparkSession, store: Store, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Move versions closed at or before ``cutoff`` to the archive; return the archive and the history.

    The archive is written first. If the job fails before rewriting the history, the next run removes those
    versions from the history without archiving them again.
    """
    history = _read_stored_history(spark, store)
    has_expired = F.isnotnull("valid_to") & (F.col("valid_to") <= time_literal(cutoff))
    expired = history.filter(has_expired)
    archived = read_table(spark, store.archive)
    if archived is not None:
        min_valid_to = expired.agg(F.min("valid_to")).first()[0] or cutoff
        overlap = archived.filter(
            F.col("valid_to") >= time_literal(min_valid_to)
        ).distinct()
        expired = join_on_keys(expired, overlap, history.columns, "left_anti")
    append_rows(expired, store.archive)
    return read_table(spark, store.archive), _rewrite_history(
        history.filter(~has_expired), store
    )


def roll_back(spark: SparkSession, store: Store, cutoff: datetime) -> ReplayResult:
    """Roll the current and history tables back to ``cutoff`` so that corrected batches can be replayed.

    Versions opened after the cutoff are deleted, and those closed after it are reopened. Current rows newer than
    the cutoff are restored from their latest open version, with nulls for the volatile metrics that the history
    does not store. This operation is idempotent.
    """

    def is_after_cutoff(col_name: str) -> Column:
        return F.coalesce(F.col(col_name) > time_literal(cutoff), F.lit(False))

    retained = _read_stored_history(spark, store).filter(~is_after_cutoff("valid_from"))
    history = _rewrite_history(
        retained.withColumn(
            "valid_to", F.when(~is_after_cutoff("valid_to"), F.col("valid_to"))
        ),
        store,
    )
    open_versions = get_open_versions(history).filter(
        F.col(ANALYZED_AT) <= time_literal(cutoff)
    )
    current = get_max_row_per_key(
        open_versions, NAME_COLUMNS, prefer=["valid_from"]
    ).withColumns(dict.fromkeys(VOLATILE_COLUMNS, F.lit(None)))
    if (existing := read_table(spark, store.current)) is not None:
        unchanged = existing.filter(~is_after_cutoff(ANALYZED_AT))
        current = union_all(
            [
                unchanged,
                join_on_keys(
                    current,
                    unchanged.select(*NAME_COLUMNS).distinct(),
                    NAME_COLUMNS,
                    "left_anti",
                ),
            ]
        )
    return ReplayResult(replace_table(current, store.current), history)


def change_allow_list(
    log: DataFrame,
    store: Store,
    old: AllowList,
    new: AllowList,
    now: datetime | None = None,
) -> ReplayResult:
    """Replay pending batches while migrating a store from the ``old`` allow-list to the ``new`` one.

    Schemas on both lists are replayed as usual. Added schemas are backfilled separately from the start of the log,
    so the watermark does not filter out their older rows and they do not cause other rows to be treated as late.
    Tables in all other schemas are removed from the current table, and their open versions are closed at the run time.
    """
    validate_allow_list(new)
    spark = log.sparkSession
    added, history = get_added_schemas(spark, old, new), read_history(
        spark, store.history
    )

    def filter_history(allow_list: AllowList) -> DataFrame | None:
        """Filter the history to a replay's schemas to avoid joining and sorting versions that would be discarded."""
        filtered = None if history is None else filter_monitored(history, allow_list)
        return None if filtered is None or filtered.isEmpty() else filtered

    incremental = replay_batches(
        log, read_table(spark, store.current), filter_history(old), old
    )
    backfilled = replay_batches(log, None, filter_history(added), added)

    def filter_allowed(
        incremental_df: DataFrame, backfilled_df: DataFrame
    ) -> list[DataFrame]:
        return [
            filter_monitored(filter_monitored(incremental_df, old), new),
            filter_monitored(backfilled_df, added),
        ]

    versions = filter_allowed(incremental.history, backfilled.history)
    if history is not None:
        run_time = utc_now(now)
        unmonitored = (
            flag_monitored(history, new).filter(~F.col(MONITORED)).drop(MONITORED)
        )
        versions.append(
            unmonitored.withColumn(
                "valid_to",
                F.coalesce(
                    "valid_to", F.when(F.col("valid_from") < run_time, run_time)
                ),
            )
        )
    history = _rewrite_history(union_all(versions), store)
    return ReplayResult(
        replace_table(
            union_all(filter_allowed(incremental.current, backfilled.current)),
            store.current,
        ),
        history,
    )


def _rewrite_history(versions: DataFrame, store: Store) -> DataFrame:
    write_history(versions, store.history, NAME_COLUMNS)
    return read_history(versions.sparkSession, store.history)


def _read_stored_history(spark: SparkSession, store: Store) -> DataFrame:
    history = read_history(spark, store.history)
    if history is None:
        raise FileNotFoundError(
            f"{store.history.qualified_name} has never been written"
        )
    return history
