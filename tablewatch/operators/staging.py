"""Staging: filter to the monitored schemas, then cast and rename raw statistics to the current table's columns."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.casts import cast_timestamp, cast_to, cast_varchar
from tablewatch.functions.columns import all_non_empty
from tablewatch.functions.times import utc_now
from tablewatch.operators.keyed import sort_by
from tablewatch.operators.skew import lookup_join_narrow
from tablewatch.schemas import (
    ANALYZED_AT,
    BATCH_ID,
    CURRENT_COLUMNS,
    MAX_NAME_LENGTH,
    NAME_COLUMNS,
    OBSERVED_AT,
    STAGING_RULES,
    VOLATILE_COLUMNS,
    ColumnRule,
)

# Schema names by group, or a DataFrame of group_name and schema_name for a list too long to inline in a filter.
AllowList = Mapping[str, Sequence[str]] | DataFrame
Mode = Literal["replay", "live"]

MONITORED = "monitored"


def validate_allow_list(allow_list: AllowList) -> None:
    """Raise ``ValueError`` if the allow-list is empty, as this is most likely a misconfiguration."""
    if (
        allow_list.isEmpty()
        if isinstance(allow_list, DataFrame)
        else not any(allow_list.values())
    ):
        raise ValueError("the allow-list names no schema")


def flag_monitored(df: DataFrame, allow_list: AllowList) -> DataFrame:
    """Add a ``monitored`` column that is true if the row's schema exactly matches an allow-list entry."""
    if isinstance(allow_list, DataFrame):
        allowed_schemas = (
            allow_list.select("schema_name", F.lit(True).alias(MONITORED))
            .dropna()
            .distinct()
        )
        return lookup_join_narrow(df, allowed_schemas, ["schema_name"]).withColumn(
            MONITORED, F.isnotnull(MONITORED)
        )
    schema_names = sorted(
        {name for schemas in allow_list.values() for name in schemas} - {None}
    )
    return df.withColumn(
        MONITORED, F.isnotnull("schema_name") & F.col("schema_name").isin(schema_names)
    )


def filter_monitored(df: DataFrame, allow_list: AllowList) -> DataFrame:
    """Filter to allow-listed schemas. Duplicate entries do not duplicate rows, and null never matches."""
    return flag_monitored(df, allow_list).filter(MONITORED).drop(MONITORED)


def filter_batch(
    df: DataFrame, batch_id: int | str | None, batch_col: str = BATCH_ID
) -> DataFrame:
    """Filter to a single batch. ``batch_id`` may be a string, such as a command-line argument."""
    if batch_id is None or not str(batch_id).strip():
        raise ValueError("a batch id is required")
    return df.filter(F.col(batch_col) == int(batch_id))


def filter_complete_names(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty name column. Whitespace-only names are kept."""
    return df.filter(all_non_empty(NAME_COLUMNS))


def normalize_columns(
    df: DataFrame, rules: Sequence[ColumnRule] = STAGING_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Select, cast and rename columns according to ``rules``, passing the ``keep`` columns through unchanged."""
    source_types = {field.name: field.dataType for field in df.schema}
    columns = [
        (
            F.col(source)
            if source_types.get(source) == dtype
            else cast_to(source, dtype)
        ).alias(target)
        for source, target, dtype in rules
    ]
    return df.select(*columns, *keep)


def truncate_names(df: DataFrame) -> DataFrame:
    """Truncate the name columns to ``MAX_NAME_LENGTH`` so that raw rows match the stored tables."""
    return df.withColumns(
        {name: cast_varchar(name, MAX_NAME_LENGTH) for name in NAME_COLUMNS}
    )


def with_analyzed_at(
    df: DataFrame, time_col: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Add ``last_analyzed_at`` from ``time_col`` if given, otherwise from a single UTC run time."""
    return df.withColumn(
        ANALYZED_AT, cast_timestamp(time_col) if time_col else utc_now(now)
    )


def stage_log_rows(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize log rows from any number of batches, using each row's observation time as ``last_analyzed_at``."""
    normalized = normalize_columns(log, keep=[OBSERVED_AT, *keep])
    return with_analyzed_at(normalized, OBSERVED_AT).select(*CURRENT_COLUMNS, *keep)


def stage_table_info(
    df: DataFrame,
    allow_list: AllowList,
    mode: Mode,
    batch_id: int | str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Stage one logged batch (``"replay"``) or the live view (``"live"``).

    Filters are applied before casting, so a numeric overflow in a filtered-out row does not fail the run.
    """
    validate_allow_list(allow_list)
    monitored = filter_monitored(df, allow_list)
    if mode == "replay":
        return stage_log_rows(filter_batch(monitored, batch_id))
    if mode == "live":
        return with_analyzed_at(normalize_columns(monitored), now=now)
    raise ValueError(f"mode must be 'replay' or 'live', not {mode!r}")


def select_history_columns(df: DataFrame) -> DataFrame:
    """Drop the volatile metrics, which change too often to be stored in the history."""
    return df.drop(*VOLATILE_COLUMNS)


def order_by_name(df: DataFrame) -> DataFrame:
    """Sort by database, schema and table: ascending by code point, nulls last."""
    return sort_by(df, NAME_COLUMNS)
