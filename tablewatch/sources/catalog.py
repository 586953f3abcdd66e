"""Spark catalog helpers. The library registers only external tables and views, so it never deletes data files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewatch.functions.columns import quoted

DEFAULT_NAMESPACE = "public"


def resolve_namespace(
    namespace: str | None = None, default: str = DEFAULT_NAMESPACE
) -> str:
    """Return the trimmed custom namespace, or the default if none is given. The two are never concatenated."""
    return default if namespace is None else namespace.strip()


def qualified_name(
    name: str, namespace: str | None = None, default: str = DEFAULT_NAMESPACE
) -> str:
    """Return the quoted ``namespace.table`` identifier."""
    return f"{quoted(resolve_namespace(namespace, default))}.{quoted(name)}"


def scan_table(
    spark: SparkSession,
    name: str,
    namespace: str | None = None,
    default: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Read a table by name."""
    return spark.table(qualified_name(name, namespace, default))


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION {_to_sql_literal(location)}"
    )


def register_external_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Register the Parquet files under ``location`` as an external table with the given qualified name.

    An existing table is repointed atomically if its schema matches; otherwise it is dropped and recreated.
    """
    if spark.catalog.tableExists(name):
        _require_external(spark, name)
        existing_columns = [
            row[:2] for row in spark.sql(f"DESCRIBE TABLE {name}").collect()
        ]
        if existing_columns == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_to_sql_literal(location)}")
            return
        drop_table(spark, name)
    spark.sql(
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION {_to_sql_literal(location)}"
    )


def invalidate_file_listing(spark: SparkSession, name: str) -> None:
    """Invalidate a table's cached file listing so the next read rebuilds it. ``REFRESH TABLE`` would list eagerly."""
    session_state = spark._jsparkSession.sessionState()
    session_state.catalog().refreshTable(
        session_state.sqlParser().parseTableIdentifier(name)
    )


def ensure_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view by qualified name. An unchanged view is skipped to avoid listing its files again."""
    if (
        not spark.catalog.tableExists(name)
        or spark.catalog.getTable(name).description != query
    ):
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {_to_sql_literal(query)} AS {query}"
        )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists, leaving its data files in place."""
    if spark.catalog.tableExists(name):
        _require_external(spark, name)
        spark.sql(f"DROP TABLE {name}")


def _require_external(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} exists and is not an external table; choose another name"
        )


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
