"""Observation log storage, partitioned so that incremental runs list and read only recent data.

A load must be committed atomically, so it is one directory even if it spans several days. It is stored under its
latest day and partitioned by day internally: ``last_day=.../load=.../observed_day=...``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablewatch.functions.times import to_day
from tablewatch.schemas import (
    BATCH_ID,
    LOG_DAY_COLUMN,
    OBSERVED_AT,
    OBSERVED_DAY,
    to_struct_type,
)
from tablewatch.sources import storage
from tablewatch.sources.parquet import conform_to_schema
from tablewatch.sources.tables import Table, append_load, get_or_create_table_version

_LAST_DAY = "last_day"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Each task sorts its entire input split, and log rows take over ten times their Parquet size in memory.
_SORTED_SPLIT_BYTES = 16 << 20


def append_observations(
    df: DataFrame, target: Table, load_id: str | None = None
) -> None:
    """Atomically append rows to an observation log, matching columns by name and creating the log if needed."""
    observations = conform_to_schema(df, target.columns).withColumn(
        OBSERVED_DAY, to_day(OBSERVED_AT)
    )

    def write_load(path: str) -> str:
        with _use_small_splits(df.sparkSession):
            observations.sortWithinPartitions(OBSERVED_DAY, BATCH_ID).write.partitionBy(
                OBSERVED_DAY
            ).parquet(path)
        days = (
            name.partition("=")[2]
            for name in storage.list_child_names(df.sparkSession, path)
        )
        return f"{_LAST_DAY}={max(map(_parse_day, days), default=date.min)}"

    append_load(df.sparkSession, target, write_load, load_id)


def scan_log(spark: SparkSession, table: Table, since: date = date.min) -> DataFrame:
    """Read a log with its ``observed_day``, pruning loads that end before ``since``. Create the log if needed."""
    version_path = get_or_create_table_version(spark, table)
    partitions = (
        name.partition("=") for name in storage.list_child_names(spark, version_path)
    )
    recent_paths = [
        f"{version_path}/{key}={day}"
        for key, _, day in partitions
        if key == _LAST_DAY and _parse_day(day) >= since
    ]
    columns = {**table.columns, **LOG_DAY_COLUMN}
    return (
        spark.read.schema(to_struct_type(columns))
        .option("basePath", version_path)
        .parquet(*recent_paths)
        .select(*columns)
    )


@contextmanager
def _use_small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so each task can sort in memory. Larger loads use more tasks."""
    previous_split_size = spark.conf.get(_SPLIT_SETTING)
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= _SORTED_SPLIT_BYTES
    ):
        yield
        return
    spark.conf.set(_SPLIT_SETTING, _SORTED_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, previous_split_size)


def _parse_day(text: str) -> date:
    """Parse a date partition value.

    The null partition maps to ``date.min`` because its rows are never pending. A year outside Python's range maps to
    ``date.max`` so that it is never pruned.
    """
    try:
        return date.fromisoformat(text)
    except ValueError:
        return date.max if text[-1:].isdigit() else date.min
