"""Queries for the refresh pipeline and its three steps: stage, upsert and snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.operators.history import detect_changes, get_open_versions
from tablewatch.operators.staging import stage_table_info
from tablewatch.plans.refresh import refresh, snapshot, stage, upsert_current
from tablewatch.plans.store import Store
from tablewatch.queries.inputs import (
    allow_list,
    create_empty_store,
    load,
    create_seeded_store,
)
from tablewatch.schemas import BATCH_ID, NAME_COLUMNS, TRACKED_COLUMNS

REFRESH_AT = datetime(2025, 4, 30, 6)
SNAPSHOT_AT = datetime(2025, 3, 3, 3)


def stage_replay_batch(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Stage one logged batch (the largest by default) and return the staging table."""
    return _stage_batch(spark, data_dir, create_empty_store(spark), batch_id)


def stage_live_stats(
    spark: SparkSession, data_dir: str, now: datetime | None = REFRESH_AT
) -> DataFrame:
    """Stage the live view with the run timestamp and return the staging table."""
    return stage(
        load(spark, data_dir, "stats_live"),
        create_empty_store(spark),
        allow_list(spark, data_dir),
        now=now,
    )


def refresh_current_from_batch(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Upsert one logged batch (the largest by default) and return the stored current table."""
    store = create_seeded_store(spark, data_dir)
    return upsert_current(_stage_batch(spark, data_dir, store, batch_id), store)


def refresh_current_live(
    spark: SparkSession, data_dir: str, now: datetime | None = REFRESH_AT
) -> DataFrame:
    """Upsert the live view and return the stored current table."""
    store = create_seeded_store(spark, data_dir)
    staged_df = stage(
        load(spark, data_dir, "stats_live"), store, allow_list(spark, data_dir), now=now
    )
    return upsert_current(staged_df, store)


def snapshot_history(
    spark: SparkSession, data_dir: str, now: datetime | None = SNAPSHOT_AT
) -> DataFrame:
    """Snapshot the stored current table and return the updated history."""
    return snapshot(spark, create_seeded_store(spark, data_dir), now)


def refresh_history_live(
    spark: SparkSession, data_dir: str, now: datetime | None = REFRESH_AT
) -> DataFrame:
    """Run the refresh pipeline on the live view and return the stored history."""
    live_df = load(spark, data_dir, "stats_live")
    return refresh(
        live_df,
        create_seeded_store(spark, data_dir),
        allow_list(spark, data_dir),
        now=now,
    )


def refresh_history_from_batch(
    spark: SparkSession,
    data_dir: str,
    batch_id: str | None = None,
    now: datetime | None = REFRESH_AT,
) -> DataFrame:
    """Run the refresh pipeline on one logged batch (the largest by default) and return the stored history.

    Unlike in a log replay, new versions are valid from the run timestamp.
    """
    log_df = load(spark, data_dir, "stats_log")
    store = create_seeded_store(spark, data_dir)
    return refresh(
        log_df,
        store,
        allow_list(spark, data_dir),
        "replay",
        _resolve_batch_id(log_df, batch_id),
        now,
    )


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each staged live row with the change a snapshot would apply: 'insert', 'update' or 'unchanged'."""
    staged_df = stage_table_info(
        load(spark, data_dir, "stats_live"), allow_list(spark, data_dir), "live"
    )
    changes_df = detect_changes(
        get_open_versions(load(spark, data_dir, "stored_history")),
        staged_df,
        NAME_COLUMNS,
        TRACKED_COLUMNS,
    )
    return changes_df.select(*NAME_COLUMNS, "table_id", "table_size_mb", "change_type")


def _stage_batch(
    spark: SparkSession, data_dir: str, store: Store, batch_id: str | None
) -> DataFrame:
    log_df = load(spark, data_dir, "stats_log")
    return stage(
        log_df,
        store,
        allow_list(spark, data_dir),
        "replay",
        _resolve_batch_id(log_df, batch_id),
    )


def _resolve_batch_id(log_df: DataFrame, batch_id: str | None) -> str:
    """Return ``batch_id``, defaulting to the ID of the batch with the most rows.

    If the log has no batches, the fallback ID is arbitrary because no ID matches any rows.
    """
    if batch_id is not None:
        return batch_id
    batch_counts_df = log_df.filter(F.isnotnull(BATCH_ID)).groupBy(BATCH_ID).count()
    largest_batch = batch_counts_df.orderBy(F.desc("count"), F.desc(BATCH_ID)).first()
    return str(largest_batch[BATCH_ID] if largest_batch else 0)
