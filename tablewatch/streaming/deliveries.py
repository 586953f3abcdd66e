"""Helpers for reading files as a stream and processing each micro-batch with a batch job."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewatch.schemas import Columns, to_struct_type
from tablewatch.sources.tables import Table, ensure_table, get_latest_table_version


def read_stream(
    spark: SparkSession, path: str, columns: Columns, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or below a path with the declared schema, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(to_struct_type(columns)).option(
        "recursiveFileLookup", "true"
    )
    # By default Spark silently ignores a file that is a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def stream_table(spark: SparkSession, table: Table) -> DataFrame:
    """Read an append-only table as a stream, creating the table if it does not exist."""
    ensure_table(spark, table)
    return read_stream(spark, get_latest_table_version(spark, table), table.columns)


def start_micro_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a unique ID that is stable across retries.

    The ID includes the query ID, which survives restarts but changes with a new checkpoint, when batch numbers reset.
    """
    query_id = Future()
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        stream_df.writeStream.foreachBatch(
            lambda df, epoch_id: process_batch(df, f"{query_id.result()}-{epoch_id}")
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(query.id)
    return query
