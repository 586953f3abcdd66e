"""Tests that stopped, retried and restarted streams produce the same results as one uninterrupted run."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewatch.queries import ingest_sql, replay_sql, streams_sql
from tablewatch.queries.inputs import TABLE_SCHEMAS, load
from tablewatch.sources.history_table import read_history
from tablewatch.sources.log_table import append_observations
from tablewatch.sources.tables import read_table
from tablewatch.streaming import inbox, monitors, state
from tablewatch.streaming.deliveries import read_stream, stream_table
from tests.builders import GROUPS, make_log_df, observation
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb


@pytest.fixture
def feed(spark, store, tmp_path):
    """Stream a table one part file at a time, restarting the query for each. The first micro-batch is replayed."""

    def stream_parts(table_name, parts, start_query):
        source_dir = tmp_path / "arrivals"
        source_dir.mkdir()
        for i, part in enumerate(parts):
            pq.write_table(part, source_dir / f"{i}.parquet")
            start_query(
                read_stream(spark, str(source_dir), TABLE_SCHEMAS[table_name])
            ).awaitTermination()
            if i == 0:
                delete_checkpoint_commits(store)

    return stream_parts


def delete_checkpoint_commits(store):
    """Delete checkpoint commit files to simulate a crash between the sink writes and the commit."""
    commit_files = list(Path(store.root).glob("*/progress/*/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


def read_table_parts(data_dir, table_name):
    return [
        pq.read_table(path)
        for path in sorted(Path(data_dir, f"{table_name}.parquet").iterdir())
    ]


def test_history_stream_recovers_after_restart(spark, store, awkward_dir, feed):
    conn = connect_duckdb(awkward_dir)
    base_sql = f"SELECT stats_log.* FROM stats_log LEFT JOIN ({replay_sql.ALL_BATCHES}) USING (batch_id)"
    parts = [
        conn.sql(f"{base_sql} WHERE coalesce(batch_no, 0) // 60 = {i}").to_arrow_table()
        for i in range(3)
    ]
    feed("stats_log", parts, lambda df: state.stream_history(df, store, GROUPS))
    assert_matches_sql(
        read_history(spark, store.history), conn, replay_sql.BACKFILLED_HISTORY
    )
    assert_matches_sql(
        read_table(spark, store.current), conn, replay_sql.BACKFILLED_CURRENT
    )


def test_current_stream_recovers_after_restart(spark, store, awkward_dir, feed):
    feed(
        "stats_log",
        read_table_parts(awkward_dir, "stats_log"),
        lambda df: state.stream_current(df, store, GROUPS),
    )
    assert_matches_sql(
        read_table(spark, store.current),
        connect_duckdb(awkward_dir),
        streams_sql.LATEST_STATES,
    )


def test_inbox_stream_recovers_after_restart(spark, store, awkward_dir, feed):
    conn = connect_duckdb(awkward_dir)
    feed(
        "stats_inbox",
        read_table_parts(awkward_dir, "stats_inbox"),
        lambda df: inbox.stream_inbox(df, store),
    )
    assert_matches_sql(
        read_table(spark, store.log), conn, ingest_sql.ACCEPTED_DISTINCT_PAYLOADS
    )
    valid_count = len(conn.sql(ingest_sql.ACCEPTED_LINES).fetchall())
    assert (
        read_table(spark, store.rejects).count()
        == load(spark, awkward_dir, "stats_inbox").count() - valid_count
    )


def test_checkpoint_reset_does_not_skip_or_duplicate_payloads(
    spark, store, awkward_dir, tmp_path
):
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()
    for i, part in enumerate(read_table_parts(awkward_dir, "stats_inbox")):
        pq.write_table(part, source_dir / f"{i}.parquet")
        inbox.stream_inbox(
            read_stream(spark, str(source_dir), TABLE_SCHEMAS["stats_inbox"]), store
        ).awaitTermination()
        shutil.rmtree(store.checkpoint("inbox"))
    assert_matches_sql(
        read_table(spark, store.log),
        connect_duckdb(awkward_dir),
        ingest_sql.ACCEPTED_DISTINCT_PAYLOADS,
    )


def test_schema_health_stream_recovers_after_restart(spark, store, awkward_dir, feed):
    feed(
        "stats_log",
        read_table_parts(awkward_dir, "stats_log"),
        lambda df: monitors.stream_schema_health(df, store),
    )
    metrics_df = monitors.read_schema_health(spark, store)
    assert_matches_sql(
        metrics_df, connect_duckdb(awkward_dir), streams_sql.SCHEMA_HEALTH
    )


def test_size_alerts_stream_recovers_after_restart(spark, store, awkward_dir, feed):
    current_df = load(spark, awkward_dir, "stored_current")
    feed(
        "stats_log",
        read_table_parts(awkward_dir, "stats_log"),
        lambda df: monitors.stream_size_alerts(df, current_df, store),
    )
    alerts_df = read_table(spark, store.table(monitors.ALERTS_TABLE))
    assert_matches_sql(alerts_df, connect_duckdb(awkward_dir), streams_sql.SIZE_ALERTS)


def test_sessions_stream_recovers_after_restart(spark, store, awkward_dir, feed):
    feed(
        "stats_log",
        read_table_parts(awkward_dir, "stats_log"),
        lambda df: monitors.stream_sessions(df, store),
    )
    sessions_df = read_table(spark, store.table(monitors.SESSIONS_TABLE))
    assert_matches_sql(
        sessions_df, connect_duckdb(awkward_dir), streams_sql.OBSERVATION_SESSIONS
    )


def test_running_stream_processes_log_appends(spark, store):
    query = state.stream_history(
        stream_table(spark, store.log), store, GROUPS, every="100 milliseconds"
    )
    try:
        for hour in (1, 2):
            batch_df = make_log_df(
                spark, [observation(name, hour, size_mb=hour) for name in "abcd"]
            )
            append_observations(batch_df.repartition(4), store.log)
            query.processAllAvailable()
    finally:
        query.stop()
    history_df = read_history(spark, store.history).select(
        "table_name", "table_size_mb"
    )
    assert_same_rows(history_df, [(name, hour) for name in "abcd" for hour in (1, 2)])


def test_daily_metrics_are_readable_from_catalog(spark, store):
    for hour in (1, 2):
        append_observations(
            make_log_df(spark, [observation("a", hour, size_mb=hour)]), store.log
        )
        monitors.stream_schema_health(
            stream_table(spark, store.log), store
        ).awaitTermination()
    metrics_df = spark.table(f"{store.namespace}.schema_health")
    assert_same_rows(metrics_df.select("observations", "max_size_mb"), [(2, 2)])
