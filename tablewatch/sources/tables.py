"""Named Parquet tables with atomic writes.

Plain Parquet cannot be updated, and overwriting it deletes the old rows before the new ones are committed. So every
replacement is written to a new numbered *version* directory, which is committed once Spark writes ``_SUCCESS``.
The catalog entry is then pointed at it. Storage is the source of truth, so a job can restart with an empty catalog.

Each table supports one writer at a time. This module never deletes data.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewatch.operators.keyed import sort_by
from tablewatch.schemas import Columns, to_struct_type
from tablewatch.sources import catalog, storage
from tablewatch.sources.parquet import conform_to_schema, read_with_schema

# Version label for history tables. These versions include superseded rows, so only ``history_table`` can read them.
RUN_PARTITIONED_LABEL = "in-runs"

_VERSION_DIGITS = 8


@dataclass(frozen=True)
class Table:
    """A table stored under ``root/namespace/name``.

    If ``columns`` is not declared, the schema is that of the latest version. ``origin`` is an existing Parquet table
    used as a read-only fallback until the first version is written.
    """

    root: str
    name: str
    namespace: str | None = None
    columns: Columns | None = None
    origin: str | None = None

    @property
    def namespace_name(self) -> str:
        return catalog.resolve_namespace(self.namespace)

    @property
    def qualified_name(self) -> str:
        return catalog.qualified_name(self.name, self.namespace)

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.namespace_name}/{self.name}"


def iter_table_versions(spark: SparkSession, table: Table) -> Iterator[str]:
    """Yield the paths of the committed versions, newest first."""
    for name in reversed(_list_version_names(spark, table)):
        if storage.exists(spark, f"{table.folder}/{name}/_SUCCESS"):
            yield f"{table.folder}/{name}"


def get_latest_table_version(spark: SparkSession, table: Table) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    return next(iter_table_versions(spark, table), None)


def get_version_label(path: str) -> str:
    """Extract the label from a version path."""
    return path.rpartition("/")[2][_VERSION_DIGITS + 1 :]


def get_next_version_path(spark: SparkSession, table: Table, label: str = "") -> str:
    """Return the output path for the next version."""
    version_names = _list_version_names(spark, table)
    next_version = int(version_names[-1][:_VERSION_DIGITS]) + 1 if version_names else 1
    return f"{table.folder}/{next_version:0{_VERSION_DIGITS}d}" + (
        f"-{label}" if label else ""
    )


def get_reader(spark: SparkSession, table: Table) -> DataFrameReader:
    """Return a reader configured with the table's declared schema, if any."""
    return (
        spark.read
        if table.columns is None
        else spark.read.schema(to_struct_type(table.columns))
    )


def read_table(spark: SparkSession, table: Table) -> DataFrame | None:
    """Read the latest version, falling back to the origin, or return None if neither exists.

    Later replacements do not affect the returned DataFrame. History tables are rejected; use ``read_history``.
    """
    if version_path := _get_plain_table_version(spark, table):
        return (
            get_reader(spark, table)
            .option("recursiveFileLookup", "true")
            .parquet(version_path)
        )
    if table.origin is None:
        return None
    return (
        read_with_schema(spark, table.origin, table.columns)
        if table.columns
        else spark.read.parquet(table.origin)
    )


def register_table(spark: SparkSession, table: Table) -> None:
    """Register a stored table in the catalog. History tables are rejected; use ``register_history``."""
    path = _get_plain_table_version(spark, table) or table.origin
    if path is None:
        raise FileNotFoundError(f"{table.qualified_name} has never been written")
    is_declared = table.columns and path != table.origin
    _publish(
        spark,
        table,
        (
            to_struct_type(table.columns)
            if is_declared
            else read_table(spark, table).schema
        ),
        path,
    )


def replace_table(df: DataFrame, target: Table, label: str = "") -> DataFrame:
    """Replace a table with ``df``, which may be derived from it, and return the written rows."""
    spark = df.sparkSession
    output_df = df if target.columns is None else conform_to_schema(df, target.columns)
    path = get_next_version_path(spark, target, label)
    output_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path)
    _publish(spark, target, output_df.schema, path)
    return spark.read.schema(output_df.schema).parquet(path)


def write_clustered(
    df: DataFrame, target: Table, sort_cols: Sequence[str]
) -> DataFrame:
    """Replace a table with ``df`` clustered by ``sort_cols`` and return the written rows."""
    return replace_table(sort_by(df, sort_cols), target)


def ensure_table(spark: SparkSession, table: Table, recreate: bool = False) -> None:
    """Create the namespace and an empty table with the declared schema if missing. ``recreate`` drops the table first."""
    if table.columns is None or table.origin is not None:
        raise ValueError(
            f"{table.qualified_name} needs declared columns and no origin to be created empty"
        )
    if recreate:
        catalog.drop_table(spark, table.qualified_name)
    if recreate or get_latest_table_version(spark, table) is None:
        typed_null = F.lit(None).cast(to_struct_type(table.columns))
        replace_table(spark.range(0).select(F.inline(F.array(typed_null))), table)
    else:
        register_table(spark, table)


def get_or_create_table_version(spark: SparkSession, table: Table) -> str:
    """Return the path of the latest version, creating an empty table if none exists."""
    if get_latest_table_version(spark, table) is None:
        ensure_table(spark, table)
    return _get_plain_table_version(spark, table)


def append_rows(df: DataFrame, target: Table, load_id: str | None = None) -> None:
    """Atomically append rows, matching columns by name and creating the table if missing; see ``append_load``."""
    append_load(
        df.sparkSession,
        target,
        conform_to_schema(df, target.columns).write.parquet,
        load_id,
    )


def append_load(
    spark: SparkSession,
    target: Table,
    write_files: Callable[[str], str | None],
    load_id: str | None = None,
) -> None:
    """Atomically append a load to a table, skipping it if ``load_id`` is already committed.

    ``write_files`` writes to the given hidden staging path and may return a destination subfolder. The load is then
    renamed into place, so readers see all of it or none. Earlier loads are neither listed nor read. If the table is
    registered in this session's catalog, the new rows become visible there too.
    """
    version_path = get_or_create_table_version(spark, target)
    attempt_id = uuid.uuid4().hex
    staging_path = f"{version_path}/.{attempt_id}"
    load_name = f"load={load_id or attempt_id}"
    # Each attempt with a load ID records its destination in a marker file, so a retry need not search the table.
    marker_dir = f"{version_path}/.loads/{load_name}"
    candidate_dirs = [
        version_path,
        *(
            f"{version_path}/{name}"
            for name in storage.list_child_names(spark, marker_dir)
        ),
    ]
    if not any(
        storage.exists(spark, f"{directory}/{load_name}")
        for directory in candidate_dirs
    ):
        subfolder = write_files(staging_path)
        if subfolder and load_id:
            storage.touch(spark, f"{marker_dir}/{subfolder}")
        storage.rename(
            spark,
            staging_path,
            "/".join(filter(None, [version_path, subfolder, load_name])),
        )
    catalog.invalidate_file_listing(spark, target.qualified_name)


def ensure_namespace(spark: SparkSession, table: Table) -> None:
    """Create the table's namespace at ``root/namespace`` if it does not exist."""
    location = storage.qualify_path(spark, f"{table.root}/{table.namespace_name}")
    catalog.ensure_namespace(spark, table.namespace_name, location)


def _get_plain_table_version(spark: SparkSession, table: Table) -> str | None:
    version_path = get_latest_table_version(spark, table)
    if version_path and get_version_label(version_path) == RUN_PARTITIONED_LABEL:
        raise ValueError(
            f"{table.qualified_name} is a history; use read_history or register_history"
        )
    return version_path


def _list_version_names(spark: SparkSession, table: Table) -> list[str]:
    return [
        name
        for name in storage.list_child_names(spark, table.folder)
        if name[:_VERSION_DIGITS].isdigit()
    ]


def _publish(spark: SparkSession, table: Table, schema: StructType, path: str) -> None:
    ensure_namespace(spark, table)
    catalog.register_external_table(
        spark, table.qualified_name, schema, storage.qualify_path(spark, path)
    )
