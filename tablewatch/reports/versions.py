"""Reports over a stored SCD Type 2 history, which may contain gaps, overlaps and duplicate rows."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tablewatch.functions.columns import changed_columns, row_changed
from tablewatch.functions.packed import parse_risk_event
from tablewatch.functions.times import to_day, epoch_micros, format_time
from tablewatch.operators.intervals import join_versions_as_of, is_valid_at
from tablewatch.operators.keyed import join_on_keys
from tablewatch.operators.running import median_by_key
from tablewatch.operators.series import SLICE_ID, assign_single_slice
from tablewatch.operators.skew import find_hot_keys, salted_join
from tablewatch.operators.staging import truncate_names
from tablewatch.schemas import HISTORY_COLUMNS, NAME_COLUMNS, TRACKED_COLUMNS
from tablewatch.workspace import materialize

_MICROS_PER_HOUR = 3_600_000_000


def diff_between(history: DataFrame, earlier: datetime, later: datetime) -> DataFrame:
    """Return the tables 'added', 'removed' or 'changed' between two timestamps, with the tracked columns that differ.

    If several versions are valid at a timestamp, the latest ``valid_from`` is used, with ties broken by the greatest
    tracked values.
    """
    version = F.struct("valid_from", *TRACKED_COLUMNS)
    old = F.col("old")
    new = F.col("new")
    valid_earlier = is_valid_at(earlier)
    valid_later = is_valid_at(later)
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(row_changed(old, new, TRACKED_COLUMNS), "changed")
    )
    diff_columns = F.when(
        F.col("change_type") == "changed", changed_columns(old, new, TRACKED_COLUMNS)
    ).otherwise(F.array())
    return (
        history.filter(valid_earlier | valid_later)
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.max(F.when(valid_earlier, version)).alias("old"),
            F.max(F.when(valid_later, version)).alias("new"),
        )
        .withColumn("change_type", change_type)
        .filter(F.isnotnull("change_type"))
        .select(
            *NAME_COLUMNS,
            "change_type",
            diff_columns.alias("changed_columns"),
            old["table_size_mb"].alias("old_size_mb"),
            new["table_size_mb"].alias("new_size_mb"),
        )
    )


def get_column_changes(history: DataFrame) -> DataFrame:
    """Return a change feed with one row per tracked column that differs between adjacent versions.

    Versions are adjacent when one starts where the other ends. Versions with equal values at the same boundary are
    pre-aggregated, so the join's cost is bounded by the number of changes. The join is salted to handle skew from
    tables with many versions at one timestamp.
    """
    versions = materialize(
        history.distinct().select(
            *NAME_COLUMNS, *TRACKED_COLUMNS, "valid_from", "valid_to"
        )
    )

    def count_by_boundary(df: DataFrame, boundary_column: str, alias: str) -> DataFrame:
        grouped = df.groupBy(
            *NAME_COLUMNS,
            F.col(boundary_column).alias("changed_at"),
            F.struct(*TRACKED_COLUMNS).alias(alias),
        )
        return grouped.agg(F.count("*").alias(f"{alias}_versions"))

    closed = count_by_boundary(
        versions.filter(F.col("valid_to") > F.col("valid_from")), "valid_to", "old"
    )
    transitions = salted_join(
        closed,
        count_by_boundary(versions, "valid_from", "new"),
        [*NAME_COLUMNS, "changed_at"],
    ).filter("old != new")
    for count_column in ("old_versions", "new_versions"):
        transitions = transitions.withColumn(
            count_column, F.explode(F.sequence(F.lit(1), count_column))
        )
    changes = F.array(*(_build_column_change(name) for name in TRACKED_COLUMNS))
    return transitions.select(*NAME_COLUMNS, "changed_at", F.inline(changes)).filter(
        F.isnotnull("column_name")
    )


def compute_daily_storage(history: DataFrame) -> DataFrame:
    """Compute each database's end-of-day table count and total size, from the earliest ``valid_from`` to the latest.

    A table with overlapping versions at midnight is counted once, using the largest size. Only overlapping versions
    are deduplicated per day; all others are aggregated directly into the database totals.
    """
    start_day = F.unix_date(to_day("valid_from"))
    first_day, last_day = (
        F.lit(day).cast("int")
        for day in history.agg(F.min(start_day), F.max(start_day)).first()
    )

    def to_report_day(time_column: str) -> Column:
        return F.unix_date(
            to_day(F.col(time_column) - F.lit(timedelta(microseconds=1)))
        )

    in_range = history.withColumns(
        {
            "from_day": F.greatest(to_report_day("valid_from"), first_day),
            "to_day": F.least(to_report_day("valid_to") - 1, last_day),
        }
    ).filter(F.col("from_day") <= F.col("to_day"))
    spans = in_range.select(
        *NAME_COLUMNS, "from_day", "to_day", F.col("table_size_mb").alias("size_mb")
    )
    daily_sizes = find_hot_keys(history, NAME_COLUMNS).route(
        spans, plain=_compute_daily_sizes, spread=_compute_daily_max_sizes
    )
    return daily_sizes.groupBy(
        "database_name", F.date_from_unix_date("day").alias("report_day")
    ).agg(F.count("*").alias("table_count"), F.sum("size_mb").alias("total_size_mb"))


def compute_change_rates(history: DataFrame) -> DataFrame:
    """Compute each table's version count, share of the history and median version lifetime in hours."""
    hours = (epoch_micros("valid_to") - epoch_micros("valid_from")) / _MICROS_PER_HOUR
    versions = materialize(
        history.distinct().select(
            *NAME_COLUMNS, "valid_from", F.when(hours > 0, hours).alias("hours")
        )
    )
    table_stats = versions.groupBy(*NAME_COLUMNS).agg(
        F.count("*").alias("version_count"),
        F.min("valid_from").alias("first_seen_at"),
        F.max("valid_from").alias("last_changed_at"),
        F.try_divide(F.count("*"), F.lit(versions.count())).alias("history_share"),
    )
    medians = median_by_key(versions, NAME_COLUMNS, "hours").withColumnRenamed(
        "median", "median_hours"
    )
    return join_on_keys(table_stats, medians, NAME_COLUMNS, "left")


def summarize_risk_events(log: DataFrame, history: DataFrame) -> DataFrame:
    """Return each well-formed risk event with its report count and the table's size and distribution at event time."""
    parsed = (
        truncate_names(log)
        .filter(F.isnotnull("risk_event"))
        .withColumn("event", parse_risk_event("risk_event"))
    )
    event_counts = (
        parsed.groupBy(*NAME_COLUMNS, "event")
        .agg(F.count("*").alias("reports"))
        .filter(F.isnotnull("event"))
    )
    events = event_counts.select(*NAME_COLUMNS, "event.*", "reports")
    return join_versions_as_of(
        events,
        truncate_names(history),
        NAME_COLUMNS,
        "occurred_at",
        ["table_size_mb", "table_dist_style"],
    )


def _compute_daily_sizes(spans: DataFrame) -> DataFrame:
    """Return the same result as ``_compute_daily_max_sizes``, aggregating only spans that overlap within a table."""
    window = Window.partitionBy(SLICE_ID, *NAME_COLUMNS).orderBy("from_day", "to_day")
    max_previous_end = F.max("to_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (max_previous_end >= F.col("from_day")) | (
        F.lead("from_day").over(window) <= F.col("to_day")
    )
    flagged = assign_single_slice(spans, NAME_COLUMNS).withColumn(
        "overlaps", overlaps.eqNullSafe(True)
    )
    return _explode_days(flagged.filter(~F.col("overlaps"))).unionByName(
        _compute_daily_max_sizes(flagged.filter(F.col("overlaps")))
    )


def _compute_daily_max_sizes(spans: DataFrame) -> DataFrame:
    return (
        _explode_days(spans)
        .groupBy(*NAME_COLUMNS, "day")
        .agg(F.max("size_mb").alias("size_mb"))
    )


def _explode_days(spans: DataFrame) -> DataFrame:
    return spans.select(
        *NAME_COLUMNS,
        F.explode(F.sequence("from_day", "to_day")).alias("day"),
        "size_mb",
    )


def _build_column_change(name: str) -> Column:
    old, new = F.col("old")[name], F.col("new")[name]
    is_timestamp = isinstance(HISTORY_COLUMNS[name], TimestampNTZType)
    old_text, new_text = (
        format_time(value) if is_timestamp else value.cast("string")
        for value in (old, new)
    )
    change = F.struct(
        F.lit(name).alias("column_name"),
        old_text.alias("old_value"),
        new_text.alias("new_value"),
    )
    return F.when(~old.eqNullSafe(new), change)
