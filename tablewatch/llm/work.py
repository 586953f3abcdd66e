"""Materialize intermediate tables on storage shared by all executors."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewatch.workspace import new_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MaterializeFn = Callable[[DataFrame], DataFrame]


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that writes a DataFrame to a scratch directory and reads it back. Delete the directory on exit.

    A materialized DataFrame survives executor loss, and its upstream shuffle files are cleaned up immediately. It is
    also reshuffled when joined, which lets AQE split a hot key; AQE cannot do so directly above an aggregate.
    """
    scratch_dir = new_scratch_dir(spark)
    counter = itertools.count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(counter)}"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
