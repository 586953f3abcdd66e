"""Queries that ingest observations and table manifests."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.times import to_day
from tablewatch.operators.staging import filter_complete_names
from tablewatch.plans.ingest import load_lines, load_manifests
from tablewatch.queries.inputs import create_empty_store, load, unique_name
from tablewatch.schemas import BATCH_ID, LOG_COLUMNS, OBSERVED_AT
from tablewatch.sources.catalog import scan_table
from tablewatch.sources.log_table import append_observations
from tablewatch.sources.manifest import read_manifest
from tablewatch.sources.tables import Table, ensure_table
from tablewatch.workspace import new_scratch_dir


def load_manifest(
    spark: SparkSession,
    data_dir: str,
    table_identifiers: Iterable[tuple[str, str, str]] | None = None,
) -> DataFrame:
    """Return manifest entries with complete names, each with its position in its manifest.

    Uses the (database, schema, table) tuples in ``table_identifiers`` if given, otherwise all readable manifests.
    """
    if table_identifiers is not None:
        return filter_complete_names(read_manifest(spark, table_identifiers))
    return load_manifests(
        load(spark, data_dir, "manifest_files"), create_empty_store(spark)
    )


def load_observation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the collector lines that pass schema validation into a new observation log and return it."""
    store = create_empty_store(spark)
    load_lines(load(spark, data_dir, "stats_inbox"), store)
    return spark.table(store.log.qualified_name)


def recreate_log_table(
    spark: SparkSession, data_dir: str, namespace: str | None = " monitoring "
) -> DataFrame:
    """Run a catalog log table through its lifecycle: create, load, recreate, reload, create if not exists.

    Reads the table by name and returns its daily row count, batch count and total size, which match a single load.
    """
    log = load(spark, data_dir, "stats_log")
    table = Table(
        new_scratch_dir(spark), unique_name("stats_log"), namespace, LOG_COLUMNS
    )
    ensure_table(spark, table)
    append_observations(log, table)
    ensure_table(spark, table, recreate=True)
    append_observations(log, table)
    ensure_table(spark, table)
    return (
        scan_table(spark, table.name, namespace)
        .groupBy(to_day(OBSERVED_AT).alias("observed_day"))
        .agg(
            F.lit(table.namespace_name).alias("namespace_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(BATCH_ID).alias("batch_count"),
            F.sum("size_mb").alias("total_size_mb"),
        )
    )
