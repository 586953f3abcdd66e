"""Queries for current storage usage and table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from tablewatch.operators.staging import filter_monitored
from tablewatch.queries.inputs import allow_list, load
from tablewatch.reports import storage


def storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monitored table storage by schema group, database and schema, with subtotals."""
    return storage.compute_storage_rollup(
        load(spark, data_dir, "stats_live"), load(spark, data_dir, "monitored_schemas")
    )


def largest_tables_per_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest tables in each database with their share of its storage."""
    return storage.find_largest_tables(load(spark, data_dir, "stats_live"))


def maintenance_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monitored tables that need a vacuum, analyze or redistribution, ranked by descending size."""
    return storage.build_maintenance_queue(
        filter_monitored(
            load(spark, data_dir, "stats_live"), allow_list(spark, data_dir)
        )
    )


def physical_design_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table counts and storage by distribution style and sort key type."""
    return storage.compute_design_breakdown(load(spark, data_dir, "stats_live"))
