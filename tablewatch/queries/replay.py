"""Queries that replay the observation log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.operators.batches import compute_batch_watermarks
from tablewatch.operators.current import WATERMARK_COL, dedupe_keys
from tablewatch.operators.keyed import join_on_keys
from tablewatch.operators.replay import get_accepted_rows
from tablewatch.plans import replay
from tablewatch.queries.inputs import (
    allow_list,
    create_empty_store,
    load,
    create_seeded_store,
)
from tablewatch.schemas import ANALYZED_AT, BATCH_ID, NAME_COLUMNS, OBSERVED_AT


def discover_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all batches that an initial run discovers in the log, in replay order."""
    return replay.discover_batches(
        load(spark, data_dir, "stats_log"), create_empty_store(spark)
    ).drop(WATERMARK_COL)


def discover_pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches newer than the stored current table's watermark, in replay order."""
    return replay.discover_batches(
        load(spark, data_dir, "stats_log"), create_seeded_store(spark, data_dir)
    )


def pending_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the staged rows that a catch-up would apply, deduplicated by table and batch."""
    log_df = load(spark, data_dir, "stats_log")
    current_df = load(spark, data_dir, "stored_current")
    return dedupe_keys(
        get_accepted_rows(log_df, current_df, allow_list(spark, data_dir)),
        [*NAME_COLUMNS, BATCH_ID],
        ANALYZED_AT,
    )


def backfill_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log into an empty store and return the current table."""
    log_df = load(spark, data_dir, "stats_log")
    return replay.catch_up_without_history(
        log_df, create_empty_store(spark), allow_list(spark, data_dir)
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log into an empty store and return each table's SCD Type 2 history."""
    return replay.backfill(
        load(spark, data_dir, "stats_log"),
        create_empty_store(spark),
        allow_list(spark, data_dir),
    ).history


def catch_up_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending batches and return the stored current table."""
    log_df = load(spark, data_dir, "stats_log")
    return replay.catch_up_without_history(
        log_df, create_seeded_store(spark, data_dir), allow_list(spark, data_dir)
    )


def catch_up_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending batches and return the stored history, including every intermediate version."""
    log_df = load(spark, data_dir, "stats_log")
    return replay.catch_up(
        log_df, create_seeded_store(spark, data_dir), allow_list(spark, data_dir)
    ).history


def history_including_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history by event time alone, so late-arriving rows are included."""
    return replay.rebuild_history(
        load(spark, data_dir, "stats_log"),
        create_empty_store(spark),
        allow_list(spark, data_dir),
    )


def resume_replay_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted backfill and return each table's stored version counts and latest state.

    The first third of the log's time range is committed. The second third is interrupted after its history write.
    The backfill then resumes from persisted state alone and is rerun with no pending batches to exercise idempotency.
    """
    log_df = load(spark, data_dir, "stats_log")
    schema_groups = allow_list(spark, data_dir)
    store = create_empty_store(spark)
    start, end = log_df.agg(F.min(OBSERVED_AT), F.max(OBSERVED_AT)).first()
    if start is not None:
        watermarks = compute_batch_watermarks(log_df, schema_groups)
        interval = (end - start) / 3
        replay.commit_current(
            replay.write_history_ahead(
                log_df, store, schema_groups, watermarks, until=start + interval
            ),
            store,
        )
        replay.write_history_ahead(
            log_df, store, schema_groups, watermarks, until=end - interval
        )
    replay.backfill(log_df, store, schema_groups)
    current_df, history_df = replay.backfill(log_df, store, schema_groups)
    version_stats_df = history_df.groupBy(*NAME_COLUMNS).agg(
        F.count("*").alias("version_count"),
        F.count_if(F.isnull("valid_to")).alias("open_versions"),
        F.max("valid_from").alias("open_since"),
    )
    return join_on_keys(
        version_stats_df,
        current_df.select(*NAME_COLUMNS, ANALYZED_AT, "table_size_mb"),
        NAME_COLUMNS,
        "left",
    )
