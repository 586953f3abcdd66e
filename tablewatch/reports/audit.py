"""SCD Type 2 integrity checks for the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.columns import row_changed
from tablewatch.functions.numbers import sum_or_zero
from tablewatch.operators.history import get_open_versions
from tablewatch.operators.keyed import join_on_keys, union_all
from tablewatch.operators.running import with_preceding_aggregates
from tablewatch.operators.skew import Measure, find_hot_keys
from tablewatch.schemas import ANALYZED_AT, NAME_COLUMNS, TRACKED_COLUMNS


def find_integrity_violations(history: DataFrame) -> DataFrame:
    """Find tables with gaps, overlaps, empty or inverted intervals, duplicate IDs or an open version count other than one."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    row_count = F.col("count")
    interval = F.struct("valid_from", F.isnull("valid_to").alias("is_open"), "valid_to")
    ordered_intervals = with_preceding_aggregates(
        history.groupBy(*NAME_COLUMNS, "valid_from", "valid_to").count(),
        NAME_COLUMNS,
        ["valid_from", F.asc_nulls_last("valid_to")],
        {"previous": Measure(F.max, interval)},
        find_hot_keys(history, NAME_COLUMNS),
    )

    def count_adjacent_violations(
        previous_condition: Column, duplicate_condition: Column
    ) -> Column:
        """Count violations, comparing an interval once with its predecessor and once with itself per duplicate."""
        return F.count_if(previous_condition) + sum_or_zero(
            F.when(duplicate_condition, row_count - 1)
        )

    previous_end = F.col("previous.valid_to")
    overlaps_previous = F.col("previous.is_open") | (previous_end > start)
    interval_checks = ordered_intervals.groupBy(*NAME_COLUMNS).agg(
        count_adjacent_violations(previous_end < start, end < start).alias("gap_count"),
        count_adjacent_violations(
            overlaps_previous, end.isNull() | (end > start)
        ).alias("overlap_count"),
        sum_or_zero(F.when(end <= start, row_count)).alias("bad_intervals"),
    )
    version_checks = history.groupBy(*NAME_COLUMNS).agg(
        (F.count("*") - F.count_distinct("scd_id")).alias("repeated_ids"),
        F.count_if(end.isNull()).alias("open_versions"),
    )
    has_violation = (
        F.greatest("gap_count", "overlap_count", "bad_intervals", "repeated_ids") > 0
    )
    return join_on_keys(interval_checks, version_checks, NAME_COLUMNS).filter(
        has_violation | (F.col("open_versions") != 1)
    )


def find_current_history_mismatches(
    current: DataFrame, history: DataFrame
) -> DataFrame:
    """Find mismatches between current rows and open history versions, e.g. after a failure between the two writes.

    ``issue`` is the first match among 'missing_in_current', 'missing_in_history', 'repeated' and 'different'.
    """
    state = F.struct(*TRACKED_COLUMNS)
    open_states = get_open_versions(history).select(*NAME_COLUMNS, state.alias("open"))
    combined = union_all(
        [current.select(*NAME_COLUMNS, state.alias("now")), open_states]
    )
    current_count = F.count("now")
    open_count = F.count("open")
    issue = (
        F.when(current_count == 0, "missing_in_current")
        .when(open_count == 0, "missing_in_history")
        .when((current_count > 1) | (open_count > 1), "repeated")
        .when(row_changed(F.max("open"), F.max("now"), TRACKED_COLUMNS), "different")
    )
    return (
        combined.groupBy(*NAME_COLUMNS)
        .agg(
            issue.alias("issue"),
            current_count.alias("current_rows"),
            open_count.alias("open_versions"),
        )
        .filter(F.isnotnull("issue"))
    )


def compute_store_totals(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return version, open version and current row counts, total size and latest analysis time per database."""
    version_counts = history.groupBy("database_name").agg(
        F.count("*").alias("versions"), F.count("valid_to").alias("closed")
    )
    return (
        union_all(
            [
                version_counts,
                current.select("database_name", "table_size_mb", ANALYZED_AT),
            ]
        )
        .groupBy("database_name")
        .agg(
            sum_or_zero("versions").alias("version_count"),
            sum_or_zero(F.col("versions") - F.col("closed")).alias("open_versions"),
            F.count_if(F.isnull("versions")).alias("current_rows"),
            sum_or_zero("table_size_mb").alias("total_size_mb"),
            F.max(ANALYZED_AT).alias(ANALYZED_AT),
        )
    )
