"""Read Parquet tables and conform them to their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablewatch.functions.casts import cast_to
from tablewatch.schemas import (
    LIVE_STAGED_COLUMNS,
    LOG_COLUMNS,
    LOG_DAY_COLUMN,
    OBSERVED_DAY,
    WAREHOUSE_COLUMN_MAPPING,
    Columns,
    to_struct_type,
)


class MissingColumnError(ValueError):
    """Raised when a source is missing a declared column."""


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select the declared columns by name, in order, and cast them to their storage types. Raise if any is missing."""
    actual_types = dict(df.dtypes)
    if missing := [name for name in columns if name not in actual_types]:
        raise MissingColumnError(f"missing columns: {', '.join(missing)}")
    casts = {
        field.name: cast_to(field.name, field.dataType)
        for field in to_struct_type(columns)
        if actual_types[field.name] != field.dataType.simpleString()
    }
    typed = df.withColumns(casts) if casts else df
    return typed if list(actual_types) == list(columns) else typed.select(*columns)


def read_with_schema(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a Parquet file or directory and conform it to the declared columns.

    The schema is inferred first, because a reader given an explicit schema silently fills missing columns with nulls.
    """
    return conform_to_schema(spark.read.parquet(path), columns)


def scan_observations(
    spark: SparkSession, source: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Read an observation log from a Parquet path; see ``as_log``."""
    return as_log(spark.read.parquet(source), renames)


def as_log(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Conform a DataFrame to the observation log schema, keeping ``observed_day`` if present."""
    df = normalize_column_names(df, renames)
    return conform_to_schema(
        df,
        (
            {**LOG_COLUMNS, **LOG_DAY_COLUMN}
            if OBSERVED_DAY in df.columns
            else LOG_COLUMNS
        ),
    )


def as_live_view(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Conform a DataFrame to the staged columns of the live statistics view."""
    return conform_to_schema(normalize_column_names(df, renames), LIVE_STAGED_COLUMNS)


def normalize_column_names(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``renames``, then fall back to ``WAREHOUSE_COLUMN_MAPPING`` for any column that is still missing."""
    df = df.withColumnsRenamed(dict(renames)) if renames else df
    existing_columns = set(df.columns)
    default_renames = {
        old: new
        for old, new in WAREHOUSE_COLUMN_MAPPING.items()
        if old in existing_columns and new not in existing_columns
    }
    return df.withColumnsRenamed(default_renames) if default_renames else df
