"""Checkpoint and scratch directories on storage shared by all executors."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``.

    It is optional only in local mode, which falls back to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tablewatch-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tablewatch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that later reads are consistent and survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def write_scratch(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory and read it back. Use this instead of ``materialize`` in loops.

    A checkpoint keeps its plan's size estimate, which joins multiply on every iteration until planning stalls on
    huge numbers. Reading the data back from Parquet resets the estimate.
    """
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
