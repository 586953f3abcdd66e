"""Timelines of individual table attributes, built from the log and ordered by observation time only."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.numbers import widen_integer
from tablewatch.operators.current import high_water_mark
from tablewatch.operators.runs import LAST_ROW, NEXT_RUN, collapse_runs
from tablewatch.operators.skew import Measure
from tablewatch.reports.storage import UNSORTED_THRESHOLD
from tablewatch.schemas import NAME_COLUMNS, OBSERVED_AT


def build_size_history_with_drops(
    log: DataFrame, max_gap: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Build an ID and size history, closing a version as 'dropped' if its table is unobserved for longer than ``max_gap``.

    The last version is checked against the log's latest timestamp rather than wall-clock time, so results are deterministic.
    """
    state_columns = ["table_id", "size_mb"]
    runs = collapse_runs(
        log.select(*NAME_COLUMNS, OBSERVED_AT, *state_columns),
        NAME_COLUMNS,
        OBSERVED_AT,
        state_columns,
        max_gap=max_gap,
    )
    next_start = F.col(NEXT_RUN)[OBSERVED_AT]
    expires_at = F.col(LAST_ROW)[OBSERVED_AT] + F.lit(max_gap)
    is_dropped = (
        F.coalesce(next_start, high_water_mark(log, OBSERVED_AT).scalar()) > expires_at
    )
    return runs.withColumn("dropped", is_dropped).select(
        *NAME_COLUMNS,
        F.col(OBSERVED_AT).alias("valid_from"),
        F.when(F.col("dropped"), expires_at).otherwise(next_start).alias("valid_to"),
        F.when(F.col("dropped"), "dropped")
        .when(next_start.isNotNull(), "changed")
        .alias("end_reason"),
        *state_columns,
    )


def find_design_periods(log: DataFrame) -> DataFrame:
    """Find each table's periods of unchanged distribution style and sort keys, with mean skew and unsorted percentage."""
    design_columns = ["diststyle", "sortkey1", "sortkey_num"]
    metric_columns = ["skew_rows", "unsorted"]
    measures = {"observations": Measure(F.sum, F.lit(1))}
    for name in metric_columns:
        measures[f"{name}_sum"] = Measure(F.sum, F.col(name).cast("double"))
        measures[f"{name}_count"] = Measure(F.sum, F.isnotnull(name).cast("int"))
    observations = log.select(
        *NAME_COLUMNS, OBSERVED_AT, *design_columns, *metric_columns
    )
    runs = collapse_runs(
        observations, NAME_COLUMNS, OBSERVED_AT, design_columns, measures=measures
    )
    return runs.select(
        *NAME_COLUMNS,
        F.col(OBSERVED_AT).alias("valid_from"),
        F.col(NEXT_RUN)[OBSERVED_AT].alias("valid_to"),
        *design_columns,
        "observations",
        *(
            F.try_divide(f"{name}_sum", f"{name}_count").alias(f"mean_{name}")
            for name in metric_columns
        ),
    )


def find_unsorted_episodes(
    log: DataFrame, threshold: float = UNSORTED_THRESHOLD
) -> DataFrame:
    """Find periods in which a table stayed at least ``threshold`` percent unsorted. Missing days do not end a period."""
    observations = log.filter(F.isnotnull("unsorted")).select(
        *NAME_COLUMNS, OBSERVED_AT, "unsorted"
    )
    runs = collapse_runs(
        observations.withColumn("is_bad", F.col("unsorted") >= threshold),
        NAME_COLUMNS,
        OBSERVED_AT,
        ["is_bad"],
        measures={
            "observations": Measure(F.sum, F.lit(1)),
            "peak_unsorted": Measure(F.max, F.col("unsorted")),
        },
    )
    return runs.filter("is_bad").select(
        *NAME_COLUMNS,
        F.col(OBSERVED_AT).alias("started_at"),
        F.col(NEXT_RUN)[OBSERVED_AT].alias("resolved_at"),
        "observations",
        "peak_unsorted",
    )


def detect_vacuums(log: DataFrame) -> DataFrame:
    """Detect vacuums in the log and estimate the storage reclaimed and rows purged by each.

    A vacuum is inferred when the unsorted percentage drops by more than half between consecutive observations.
    Rebuilds have the same effect but change the table ID, so they are excluded.

    Rows may be loaded between the two observations, so ``purged_rows`` is the decrease in deleted rows, and
    ``reclaimed_mb`` compares the new size with the estimated size of the existing and loaded rows at the previous
    size per row. Both are clamped to a minimum of 0. ``net_change_mb`` is the unadjusted size difference.
    """
    value_columns = [
        "table_id",
        "unsorted",
        "size_mb",
        "tbl_rows",
        "estimated_visible_rows",
    ]
    observations = log.filter(F.isnotnull("table_id") & F.isnotnull("unsorted")).select(
        *NAME_COLUMNS, OBSERVED_AT, *value_columns
    )
    runs = collapse_runs(
        observations,
        NAME_COLUMNS,
        OBSERVED_AT,
        ["table_id", "unsorted"],
        peek=value_columns,
    )
    before, after = F.col(LAST_ROW), F.col(NEXT_RUN)
    deleted_before, deleted_after = (
        row["tbl_rows"] - row["estimated_visible_rows"] for row in (before, after)
    )
    purged_rows = _clamp_non_negative(deleted_before - deleted_after)
    size_without_vacuum = F.call_function(
        "div",
        widen_integer(before["size_mb"]) * (after["tbl_rows"] + purged_rows),
        F.nullifzero(before["tbl_rows"]),
    )
    return runs.filter(
        (after["table_id"] == before["table_id"])
        & (after["unsorted"] * 2 < before["unsorted"])
    ).select(
        *NAME_COLUMNS,
        after[OBSERVED_AT].alias("detected_at"),
        before["unsorted"].alias("unsorted_before"),
        after["unsorted"].alias("unsorted_after"),
        _clamp_non_negative(size_without_vacuum - after["size_mb"]).alias(
            "reclaimed_mb"
        ),
        purged_rows.alias("purged_rows"),
        (after["size_mb"] - before["size_mb"]).alias("net_change_mb"),
    )


def _clamp_non_negative(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)
