"""Append-only storage for an SCD Type 2 history. Incremental runs neither read nor rewrite closed versions.

Each table version is a Parquet table partitioned by run and part. With one atomic rename, a run commits the row
versions that it ``closed`` and all those still ``open`` after it. The full history is therefore every run's closed
partition plus the latest run's open partition. The next run needs only that open partition and the ``last``
partition, which records the few keys whose latest row version was already closed when the table version was created.
Any row version closed after that has a successor with a later ``valid_from``.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.columns import quoted
from tablewatch.functions.times import time_literal
from tablewatch.operators.history import get_closed_versions
from tablewatch.operators.keyed import union_all
from tablewatch.sources import catalog, storage, tables
from tablewatch.sources.tables import Table

_RUN, _PART = "stored_run", "stored_part"


def read_history(spark: SparkSession, table: Table) -> DataFrame | None:
    """Read the full history, falling back to the table's origin. Return None if neither exists."""
    if (version_path := tables.get_latest_table_version(spark, table)) is None:
        return tables.read_table(spark, table)
    history = (
        tables.get_reader(spark, table)
        .parquet(version_path)
        .filter(_build_history_predicate(str(_get_last_run(spark, version_path))))
    )
    # The coalesce default is never used. It marks closed rows as non-null, so an IS NULL filter prunes their partitions.
    valid_to = F.when(
        F.col(_PART) == "closed", F.coalesce("valid_to", time_literal(datetime.max))
    )
    return history.withColumn("valid_to", valid_to).drop(_RUN, _PART)


def read_history_head(spark: SparkSession, table: Table) -> DataFrame | None:
    """Read only what an incremental run needs: the open versions and each key's latest ``valid_from``."""
    if (version_path := tables.get_latest_table_version(spark, table)) is None:
        return tables.read_table(spark, table)
    partition_paths = (
        f"{version_path}/{_RUN}=0/{_PART}=last",
        f"{version_path}/{_RUN}={_get_last_run(spark, version_path)}/{_PART}=open",
    )
    return tables.get_reader(spark, table).parquet(
        *(path for path in partition_paths if storage.exists(spark, path))
    )


def write_history(
    versions: DataFrame, table: Table, keys: Sequence[str], all_end_open: bool = False
) -> None:
    """Replace the full history, clustered by ``valid_to`` and key.

    Set ``all_end_open`` only if every key's latest version is open; it skips the scan for closed keys.
    """
    spark = versions.sparkSession
    version_path = tables.get_next_version_path(
        spark, table, tables.RUN_PARTITIONED_LABEL
    )
    _write_partitions(versions, f"{version_path}/{_RUN}=0", keys)
    written = (
        spark.read.schema(versions.schema)
        .parquet(f"{version_path}/{_RUN}=0")
        .drop(_PART)
    )
    closed_keys = union_all(
        [
            written.limit(0),
            _get_closed_keys(written, keys).filter(F.lit(not all_end_open)),
        ]
    )
    closed_keys.write.parquet(f"{version_path}/{_RUN}=0/{_PART}=last")
    storage.touch(spark, f"{version_path}/_SUCCESS")
    register_history(spark, table)


def extend_history(updates: DataFrame, table: Table, keys: Sequence[str]) -> None:
    """Append a run's output: all previously open versions, whether or not the run closed them, plus the new ones."""
    spark = updates.sparkSession
    if version_path := tables.get_latest_table_version(spark, table):
        temp_path = f"{version_path}/.{uuid.uuid4().hex}"
        _write_partitions(updates, temp_path, keys)
        storage.rename(
            spark,
            temp_path,
            f"{version_path}/{_RUN}={_get_last_run(spark, version_path) + 1}",
        )
        register_history(spark, table)
    elif table.origin:
        write_history(
            union_all([get_closed_versions(tables.read_table(spark, table)), updates]),
            table,
            keys,
        )
    else:
        write_history(updates, table, keys, all_end_open=True)


def register_history(spark: SparkSession, table: Table) -> None:
    """Register the full history as a view. It picks up later runs, so it is created only once per table version."""
    version_path = tables.get_latest_table_version(spark, table)
    if not (version_path or table.origin):
        raise FileNotFoundError(f"{table.qualified_name} has never been written")
    path = storage.qualify_path(spark, version_path or table.origin)
    history_select = f"* EXCEPT ({_RUN}, {_PART}) FROM stored WHERE {_build_history_predicate(f'(SELECT max({_RUN}) FROM stored)')}"
    query = f"WITH stored AS (SELECT * FROM parquet.{quoted(path)}) SELECT {history_select if version_path else '* FROM stored'}"
    tables.ensure_namespace(spark, table)
    catalog.ensure_view(spark, table.qualified_name, query)


def _get_closed_keys(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest ``valid_from`` and ``valid_to`` of each key whose latest version is closed.

    Taking the max of plain timestamp columns avoids a sort.
    """
    open_from = F.max(F.when(F.isnull("valid_to"), F.col("valid_from"))).alias(
        "_open_from"
    )
    latest = versions.groupBy(*keys).agg(
        open_from, *(F.max(name).alias(name) for name in ("valid_from", "valid_to"))
    )
    return latest.filter(~F.equal_null("_open_from", "valid_from")).drop("_open_from")


def _build_history_predicate(last_run: str) -> str:
    return f"{_PART} = 'closed' OR ({_PART} = 'open' AND {_RUN} = {last_run})"


def _get_last_run(spark: SparkSession, version_path: str) -> int:
    return max(
        int(name.partition("=")[2])
        for name in storage.list_child_names(spark, version_path)
        if name.startswith(_RUN)
    )


def _write_partitions(versions: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write the open and closed partitions, range-partitioned and sorted by ``valid_to`` and key.

    The input partition id breaks ties, which avoids skew when many rows share a sort key.
    """
    sort_order = [F.asc_nulls_last(name) for name in ("valid_to", *keys)]
    # Pack the remaining columns into a struct so they are copied as one value during sampling, shuffle and sort.
    value_columns = [
        name for name in versions.columns if name not in ("valid_to", *keys)
    ]
    packed = versions.select(
        "valid_to", *keys, F.struct(*map(quoted, value_columns)).alias("_others")
    )
    repartitioned = packed.withColumn(_PART, F.spark_partition_id()).repartitionByRange(
        *sort_order, _PART
    )
    labeled = repartitioned.withColumn(
        _PART, F.when(F.isnull("valid_to"), "open").otherwise("closed")
    )
    output_columns = (
        F.col("_others")[name].alias(name) if name in value_columns else name
        for name in versions.columns
    )
    labeled.sortWithinPartitions(_PART, *sort_order).select(
        *output_columns, _PART
    ).write.partitionBy(_PART).parquet(path)
