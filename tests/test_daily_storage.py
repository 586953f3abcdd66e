"""Tests for daily storage totals over long-lived and overlapping versions."""

from collections import defaultdict
from random import Random

import pytest

from tablewatch.reports.versions import compute_daily_storage
from tests.builders import at, make_history_df, version
from tests.compare import assert_same_rows
from tests.effort import run_in_job_group, get_shuffle_metrics


def test_long_lived_versions_do_not_shuffle_one_row_per_table_per_day(spark):
    rows = [version(f"t{i}", 1, None, table_size_mb=2) for i in range(500)]
    history = make_history_df(
        spark, [*rows, version("t0", 24 * 99 + 1, None, table_size_mb=1)]
    )
    expected = [("shop", at(24 * day).date(), 500, 1000) for day in range(100)]
    jobs = run_in_job_group(
        spark,
        lambda: assert_same_rows(compute_daily_storage(history.coalesce(2)), expected),
    )
    assert get_shuffle_metrics(spark, jobs).rows < 500 * 100 / 10


@pytest.mark.usefixtures("either_route")
def test_nested_adjacent_and_duplicate_versions_count_once_per_day(spark):
    rng = Random(1)
    rows = []
    sizes_by_day = defaultdict(lambda: defaultdict(list))
    for i in range(300):
        name = rng.choice([None, *map(str, range(60))])
        start = i % 30
        days = rng.choice([None, -1, 0, 1, 1, 2, 3, 9])
        size = rng.choice([None, *range(9)])
        end = None if days is None else 24 * (start + days) + 1
        rows.append(version(name, 24 * start + 1, end, table_size_mb=size))
        for day in range(start, 30 if days is None else min(start + days, 30)):
            sizes_by_day[day][name].append(size or 0)
    expected = [
        ("shop", at(24 * day).date(), len(sizes), sum(map(max, sizes.values())))
        for day, sizes in sizes_by_day.items()
    ]
    assert_same_rows(
        compute_daily_storage(make_history_df(spark, rows + rows[:20])), expected
    )
