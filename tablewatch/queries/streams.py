"""Streaming queries. Each processes all available input in the data directory and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from tablewatch.queries.inputs import allow_list, create_empty_store, load, load_stream
from tablewatch.sources.history_table import read_history
from tablewatch.sources.tables import read_table
from tablewatch.streaming import inbox, monitors, state


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table from the log stream."""
    log = load_stream(spark, data_dir, "stats_log")
    store = create_empty_store(spark)
    state.stream_history(log, store, allow_list(spark, data_dir)).awaitTermination()
    return read_history(spark, store.history)


def stream_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each monitored table, handling out-of-order log rows."""
    log = load_stream(spark, data_dir, "stats_log")
    store = create_empty_store(spark)
    state.stream_current(log, store, allow_list(spark, data_dir)).awaitTermination()
    return read_table(spark, store.current)


def stream_load_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of collector lines into the log, deduplicating payloads."""
    store = create_empty_store(spark)
    inbox.stream_inbox(
        load_stream(spark, data_dir, "stats_inbox"), store
    ).awaitTermination()
    return read_table(spark, store.log)


def stream_daily_schema_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and maximum metric values per database, schema and day."""
    store = create_empty_store(spark)
    monitors.stream_schema_health(
        load_stream(spark, data_dir, "stats_log"), store
    ).awaitTermination()
    return monitors.read_schema_health(spark, store)


def stream_size_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each table whose size doubled or halved relative to the stored current table."""
    store = create_empty_store(spark)
    current = load(spark, data_dir, "stored_current")
    monitors.stream_size_alerts(
        load_stream(spark, data_dir, "stats_log"), current, store
    ).awaitTermination()
    return read_table(spark, store.table(monitors.ALERTS_TABLE))


def stream_observation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each table's observations. Monitoring outages appear as gaps between sessions."""
    store = create_empty_store(spark)
    monitors.stream_sessions(
        load_stream(spark, data_dir, "stats_log"), store
    ).awaitTermination()
    return read_table(spark, store.table(monitors.SESSIONS_TABLE))
