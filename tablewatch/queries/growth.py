"""Growth queries over the observation log."""

from pyspark.sql import DataFrame, SparkSession

from tablewatch.queries.inputs import load
from tablewatch.reports import growth


def weekly_schema_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schema's weekly storage size and week-over-week change."""
    return growth.compute_weekly_growth(load(spark, data_dir, "stats_log"))


def fastest_growing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 tables by storage growth."""
    return growth.find_fastest_growing(load(spark, data_dir, "stats_log"))


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily row count changes that are outliers for their table."""
    return growth.detect_row_count_anomalies(load(spark, data_dir, "stats_log"))


def approx_distinct_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tables and physical table IDs per schema, weekly and overall."""
    return growth.estimate_distinct_tables(load(spark, data_dir, "stats_log"))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of table size per schema and week."""
    return growth.estimate_size_quantiles(load(spark, data_dir, "stats_log"))
