"""Tests for high-water mark filtering, deduplication and upserts."""

import pytest

from tablewatch.operators.current import (
    DuplicateKeyError,
    dedupe_keys,
    update_current,
    upsert_by_key,
)
from tablewatch.reports.quality import find_duplicate_observations
from tests.builders import at, make_log_df, observation
from tests.compare import assert_same_rows

SCHEMA = "name string, size long, time timestamp_ntz"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def test_upsert_replaces_all_matched_rows_and_keeps_unmatched_duplicates(rows):
    target = rows(
        ("a", 1, at(1)),
        ("a", 2, at(1)),
        (None, 3, at(1)),
        ("b", 4, None),
        ("b", 4, None),
    )
    updates = [("a", None, at(2)), (None, 5, at(2)), ("c", 6, at(2))]
    assert_same_rows(
        upsert_by_key(target, rows(*updates), ["name"]),
        [*updates, ("b", 4, None), ("b", 4, None)],
    )


def test_high_water_mark_is_global_and_exclusive(rows):
    staged = rows(
        ("early", 1, at(1)),
        ("tied", 1, at(2.5)),
        ("late", 1, at(3)),
        ("untimed", 1, None),
    )
    updated = update_current(rows(("a", 1, at(2.5))), staged, ["name"], "time")
    assert_same_rows(updated.select("name"), [("a",), ("late",)])
    assert_same_rows(update_current(updated, staged, ["name"], "time"), updated)


def test_missing_or_empty_target_triggers_full_load(rows):
    staged = rows(("a", 1, at(1)), ("b", 1, at(2)))
    assert_same_rows(update_current(None, staged, ["name"], "time"), staged)
    assert_same_rows(update_current(rows(), staged, ["name"], "time"), staged)


def test_dedupe_keeps_latest_row_and_breaks_ties_by_greatest_value(rows):
    duplicates = rows(
        ("a", 9, at(1)),
        ("a", None, at(2)),
        ("a", 2, at(2)),
        ("a", 1, at(2)),
        ("a", 99, None),
    )
    assert_same_rows(dedupe_keys(duplicates, ["name"], "time"), [("a", 2, at(2))])


def test_strict_mode_raises_only_on_duplicate_keys(spark, rows):
    assert (
        dedupe_keys(
            rows(("a", 1, at(1))), ["name"], "time", on_duplicate="error"
        ).count()
        == 1
    )
    with pytest.raises(DuplicateKeyError, match="2 times"):
        dedupe_keys(
            rows((None, 1, at(1)), (None, 1, at(1))),
            ["name"],
            "time",
            on_duplicate="error",
        )
    with pytest.raises(DuplicateKeyError):
        find_duplicate_observations(
            make_log_df(spark, [observation("a", 1)] * 2), strict=True
        )
