"""Helpers for loading tables from a data directory and creating temporary stores for job output."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch import schemas
from tablewatch.operators.keyed import union_all
from tablewatch.operators.staging import AllowList
from tablewatch.plans.store import Store
from tablewatch.sources.allow_list import read_allow_list
from tablewatch.sources.parquet import read_with_schema, scan_observations
from tablewatch.streaming.deliveries import read_stream
from tablewatch.workspace import new_scratch_dir

TABLE_SCHEMAS = {
    "stats_log": schemas.LOG_COLUMNS,
    "stats_live": schemas.LIVE_COLUMNS,
    "stats_inbox": schemas.INBOX_COLUMNS,
    "stored_current": schemas.CURRENT_COLUMNS,
    "stored_history": schemas.HISTORY_COLUMNS,
    "monitored_schemas": schemas.ALLOW_LIST_COLUMNS,
    "manifest_files": schemas.MANIFEST_FILE_COLUMNS,
    "table_specs": schemas.SPEC_COLUMNS,
    "data_files": schemas.FILE_COLUMNS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema, or infer the schema if none is declared."""
    path = table_path(data_dir, name)
    if name == "stats_log":
        return scan_observations(spark, path)
    return (
        read_with_schema(spark, path, TABLE_SCHEMAS[name])
        if name in TABLE_SCHEMAS
        else spark.read.parquet(path)
    )


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` as a streaming DataFrame."""
    return read_stream(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def allow_list(spark: SparkSession, data_dir: str) -> AllowList:
    """Read the allow list of monitored schemas."""
    return read_allow_list(spark, table_path(data_dir, "monitored_schemas"))


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store with its own directory and namespace."""
    return Store(new_scratch_dir(spark), unique_name("run"))


def create_seeded_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded with the current and history tables in ``data_dir``."""
    seed_paths = (
        table_path(data_dir, name) for name in ("stored_current", "stored_history")
    )
    return Store(new_scratch_dir(spark), unique_name("run"), *seed_paths)


def unique_name(prefix: str) -> str:
    """Generate a catalog name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def union_table_results(profiles: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Union per-table results, adding ``table_name`` as the first column."""
    return union_all(
        profile.select(F.lit(name).alias("table_name"), "*")
        for name, profile in profiles
    )
