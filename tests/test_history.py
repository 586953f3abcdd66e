"""Tests for individual SCD Type 2 operations."""

import pytest

from tablewatch.operators.history import (
    history_from_log,
    repair_versions,
    snapshot_scd2,
)
from tablewatch.reports.audit import find_integrity_violations
from tablewatch.schemas import NAME_COLUMNS, TRACKED_COLUMNS
from tests.builders import at, make_history_df, named, version
from tests.compare import assert_same_rows

COMPARED_COLUMNS = ["table_name", "table_size_mb", "valid_from", "valid_to"]


def apply_snapshot(spark, history, sizes, as_of):
    rows = [
        named(name, table_size_mb=size, last_analyzed_at=at(5))
        for name, size in sizes.items()
    ]
    source = make_history_df(spark, rows).select(
        *NAME_COLUMNS, *TRACKED_COLUMNS, "last_analyzed_at"
    )
    return snapshot_scd2(history, source, NAME_COLUMNS, TRACKED_COLUMNS, as_of)


def test_snapshot_closes_changed_versions_and_opens_new_ones(spark):
    existing = [
        version(name, 1, None, table_size_mb=1)
        for name in ("same", "changed", "absent")
    ]
    history = apply_snapshot(
        spark,
        make_history_df(spark, existing),
        {"same": 1, "changed": None, "new": 3},
        at(9),
    )
    expected = [
        ("same", 1, at(1), None),
        ("absent", 1, at(1), None),
        ("changed", 1, at(1), at(9)),
        ("changed", None, at(9), None),
        ("new", 3, at(9), None),
    ]
    assert_same_rows(history.select(COMPARED_COLUMNS), expected)
    assert_same_rows(
        apply_snapshot(spark, history, {"same": 1, "changed": None, "new": 3}, at(10)),
        history,
    )


def test_valid_from_uses_run_time_or_timestamp_column(spark):
    time_columns = ["last_analyzed_at", "updated_at", "valid_from"]
    assert_same_rows(
        apply_snapshot(spark, None, {"a": 1}, at(9)).select(time_columns),
        [(at(5), at(9), at(9))],
    )
    assert_same_rows(
        apply_snapshot(
            spark, make_history_df(spark, []), {"a": 1}, "last_analyzed_at"
        ).select(time_columns),
        [(at(5),) * 3],
    )


def test_snapshot_skips_table_with_version_starting_at_or_after_run_time(spark):
    history = make_history_df(
        spark,
        [version("a", 1, None, table_size_mb=1), version("a", 9, 10, table_size_mb=2)],
    )
    assert_same_rows(apply_snapshot(spark, history, {"a": 3}, at(9)), history)


def test_snapshot_closes_only_changed_versions_when_multiple_are_open(spark):
    history = make_history_df(
        spark,
        [
            version("a", 1, None, table_size_mb=1),
            version("a", 2, None, table_size_mb=2),
        ],
    )
    expected = [("a", 1, at(1), None), ("a", 2, at(2), at(9))]
    assert_same_rows(
        apply_snapshot(spark, history, {"a": 1}, at(9)).select(COMPARED_COLUMNS),
        expected,
    )


def test_repair_restores_integrity_and_is_idempotent(spark, awkward_dir):
    repaired = repair_versions(
        spark.read.parquet(f"{awkward_dir}/stored_history.parquet"),
        NAME_COLUMNS,
        TRACKED_COLUMNS,
    )
    violations = find_integrity_violations(repaired).filter(
        "gap_count + overlap_count + bad_intervals > 0 OR open_versions != 1"
    )
    assert violations.isEmpty()
    assert_same_rows(repair_versions(repaired, NAME_COLUMNS, TRACKED_COLUMNS), repaired)


def test_both_code_paths_accept_string_timestamps_and_reject_boolean_ordering(
    spark, either_route
):
    rows = [("a", str(at(hour)), hour // 2, hour > 9) for hour in range(40)]
    series = spark.createDataFrame(
        rows, "key string, time string, state long, flag boolean"
    )
    versions = history_from_log(series, ["key"], ["state"], "time")
    assert_same_rows(
        versions.select("state", "valid_from"),
        [(state, at(2 * state)) for state in range(20)],
    )
    with pytest.raises(TypeError, match="must be a time or a number"):
        history_from_log(series, ["key"], ["state"], "flag")
