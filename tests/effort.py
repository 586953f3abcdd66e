"""Helpers for measuring the cost of Spark jobs from their task metrics."""

import uuid
from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    """The number of completed tasks and of rows read from files and checkpoints."""

    tasks: int
    rows_read: int


class ShuffleMetrics(NamedTuple):
    """Shuffle write totals, in rows and bytes."""

    rows: int
    size: int


def measure_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run ``action`` and sum the stage metrics of all jobs that it triggers."""
    stages = _get_stages(spark, run_in_job_group(spark, action))
    return JobMetrics(
        sum(stage.numCompleteTasks() for stage in stages),
        sum(stage.inputRecords() for stage in stages),
    )


def get_shuffle_metrics(spark: SparkSession, group_id: str) -> ShuffleMetrics:
    """Return the shuffle write totals of a completed job group. A streaming query's group ID is its run ID."""
    writes = [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
        for stage in _get_stages(spark, group_id)
    ]
    return ShuffleMetrics(*map(sum, zip(*writes)))


def run_in_job_group(spark: SparkSession, action: Callable[[], object]) -> str:
    """Run ``action`` in a new job group and return the group ID."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measuring effort")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return group_id


def _get_stages(spark: SparkSession, group_id: str) -> list:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = []
    for stage_id in stage_ids:
        # In a long session Spark evicts skipped stages immediately. They ran no tasks, so they are safe to ignore.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    assert stages
    return stages
