"""Queries that track individual table attributes over time."""

from pyspark.sql import DataFrame, SparkSession

from tablewatch.operators.deadband import build_deadband_history
from tablewatch.queries.inputs import load
from tablewatch.reports import timelines
from tablewatch.schemas import NAME_COLUMNS, OBSERVED_AT


def history_with_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a size history that also closes a version when its table has not been observed for three days."""
    return timelines.build_size_history_with_drops(load(spark, data_dir, "stats_log"))


def design_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's distribution style and sort key history, with mean skew and unsorted percentage per period."""
    return timelines.find_design_periods(load(spark, data_dir, "stats_log"))


def unsorted_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a table stayed at or above the unsorted threshold, with their resolution times."""
    return timelines.find_unsorted_episodes(load(spark, data_dir, "stats_log"))


def history_with_deadband(
    spark: SparkSession, data_dir: str, percent: int = 10
) -> DataFrame:
    """Build a compact size history that ignores changes of up to ``percent`` from the last recorded size."""
    return build_deadband_history(
        load(spark, data_dir, "stats_log"),
        NAME_COLUMNS,
        OBSERVED_AT,
        "size_mb",
        percent,
    )


def vacuum_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effectiveness of each vacuum detected in the log by storage reclaimed and rows purged."""
    return timelines.detect_vacuums(load(spark, data_dir, "stats_log"))
