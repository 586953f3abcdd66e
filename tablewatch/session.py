"""Spark session setup for the jobs. The library works with any session; these settings only tune performance."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run generates more classes than the default cache size of 100, so a stream would recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation each stream has its own class loader and cannot reuse compiled classes at all.
    "spark.sql.artifact.isolation.enabled": "false",
    # Let Spark clean up checkpoints of unreferenced DataFrames, which accumulate while a stream runs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_TASKS_PER_CORE = 3


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with the library defaults overridden by ``settings``."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName("tablewatch")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def even_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily split scans and shuffles into evenly sized tasks, several per core.

    Settings already on the session take precedence. By default Spark assumes a 4 MB file open cost and packs the
    largest files first. Late-arriving rows leave many small files in a log, so most tasks would read only small files
    while a few would read nearly all the rows.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.files.minPartitionNum": _TASKS_PER_CORE
        * spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
