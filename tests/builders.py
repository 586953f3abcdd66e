"""Builders for test rows and DataFrames."""

from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tablewatch.schemas import HISTORY_COLUMNS, LOG_COLUMNS, Columns, to_struct_type

GROUPS = {"production": ["sales"], "staging": ["sales_prep"]}

# Daylight saving time starts on this day, so 02:00 does not exist in the test session's time zone.
START = datetime(2025, 3, 9)


def at(hours: float) -> datetime:
    """Return ``START`` plus the given number of hours."""
    return START + timedelta(hours=hours)


def make_arrow_table(columns: Columns, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema; missing values are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(to_struct_type(columns)))


def frame(spark: SparkSession, columns: Columns, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the declared schema; missing values are null."""
    return spark.createDataFrame(
        make_arrow_table(columns, rows), to_struct_type(columns)
    )


def named(table: str | None, **values: object) -> dict:
    """Build a row for a table in a monitored schema."""
    return {
        "database_name": "shop",
        "schema_name": "sales",
        "table_name": table,
        **values,
    }


def observation(table: str | None, hour: int, **values: object) -> dict:
    """Build a log row observed at ``hour``, which is also its batch ID."""
    return named(table, **{"batch_id": hour, "observed_at": at(hour), **values})


def version(table: str, start: float, end: float | None, **values: object) -> dict:
    """Build a history row valid from hour ``start`` to hour ``end``."""
    timestamps = {
        "updated_at": at(start),
        "valid_from": at(start),
        "valid_to": None if end is None else at(end),
    }
    return named(table, **{"scd_id": f"{table}-{start}", **timestamps, **values})


def make_log_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the observation log schema."""
    return frame(spark, LOG_COLUMNS, rows)


def make_history_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the history table schema."""
    return frame(spark, HISTORY_COLUMNS, rows)
