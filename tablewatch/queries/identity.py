"""Queries on table keys, IDs and lifecycle changes."""

from pyspark.sql import DataFrame, SparkSession

from tablewatch.queries.inputs import load
from tablewatch.reports import identity


def joined_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged tables whose concatenated database, schema and table names give a colliding or null key."""
    return identity.find_key_collisions(load(spark, data_dir, "stats_log"))


def reissue_version_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, collision-safe ID for each stored version alongside its existing ID."""
    return identity.recompute_scd_ids(load(spark, data_dir, "stored_history"))


def table_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 32-bit ID for each logged table instance, derived from its names and creation time in seconds."""
    return identity.compute_table_fingerprints(load(spark, data_dir, "stats_log"))


def table_recreations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when tables were dropped and recreated under the same name, with row counts before and after."""
    return identity.detect_recreations(load(spark, data_dir, "stats_log"))


def vanished_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored tables that are missing from the live view, classified as renamed or dropped."""
    return identity.find_missing_tables(
        load(spark, data_dir, "stored_current"), load(spark, data_dir, "stats_live")
    )


def rename_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group table names connected by any chain of renames and recreations into lineages."""
    return identity.compute_lineages(load(spark, data_dir, "stats_log"))
