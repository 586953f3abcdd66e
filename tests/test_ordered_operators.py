"""Test order-dependent operators against brute-force results on both execution paths."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tablewatch.operators.components import find_component_roots
from tablewatch.operators.deadband import build_deadband_history
from tablewatch.operators.intervals import join_versions_as_of
from tablewatch.operators.running import median_by_key, with_preceding_aggregates
from tablewatch.operators.runs import collapse_runs
from tablewatch.operators.sessions import extend_sessions
from tablewatch.operators.skew import Measure, salted_join
from tests.builders import at
from tests.compare import assert_same_rows, nulls_lowest

pytestmark = pytest.mark.usefixtures("either_route")

SERIES_SCHEMA = "key string, time timestamp_ntz, value long"


def series_by_key(rows):
    """Return each key's (time, value) pairs in time order, keeping the maximum value per timestamp."""
    series = defaultdict(dict)
    for key, time, value in sorted(rows, key=nulls_lowest):
        series[key][time] = value
    return {key: list(values.items()) for key, values in series.items()}


def test_collapse_runs_merges_across_slices(spark):
    rng = Random(1)
    rows = [("constant", at(hour), 1) for hour in range(100)]
    rows += [
        (None, at(rng.randrange(150)), rng.choice([None, 1, 1, 2])) for _ in range(200)
    ]
    rows += [("rare", at(0), None)] + [("copies", at(7), 5)] * 150
    expected = []
    for key, series in series_by_key(rows).items():
        runs = [list(run) for _, run in groupby(series, key=lambda pair: pair[1])]
        for index, run in enumerate(runs):
            next_run = runs[index + 1][0] if index + 1 < len(runs) else None
            expected.append((key, *run[0], len(run), index == 0, run[-1], next_run))
    source_df = spark.createDataFrame([*rows, ("rare", None, 1)], SERIES_SCHEMA)
    actual_df = collapse_runs(
        source_df,
        ["key"],
        "time",
        ["value"],
        measures={"n": Measure(F.sum, F.lit(1))},
        peek=["value"],
    )
    assert_same_rows(
        actual_df.select(
            "key", "time", "value", "n", "is_first_run", "last_row", "next_run"
        ),
        expected,
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_measures_are_aggregated_over_preceding_rows(spark, keys):
    rng = Random(2)
    names = [rng.choice(["a", "a", None, str(hour)]) for hour in range(150)]
    rows = [
        (name, at(hour), rng.choice([None, -5, hour]))
        for hour, name in enumerate(names)
    ]
    expected = []
    for key, time, value in rows:
        preceding = [
            row[2]
            for row in rows
            if row[1] > time and row[2] is not None and (row[0] == key or not keys)
        ]
        expected.append(
            (
                key,
                time,
                value,
                sum(preceding) if preceding else None,
                min(preceding, default=None),
            )
        )
    measures = {
        "total": Measure(F.sum, F.col("value")),
        "least": Measure(F.min, F.col("value")),
    }
    assert_same_rows(
        with_preceding_aggregates(
            spark.createDataFrame(rows, SERIES_SCHEMA), keys, [F.desc("time")], measures
        ),
        expected,
    )


def test_medians_are_exact(spark):
    values_by_key = {
        "even": list(range(0, 120, 3)),
        "odd": list(range(31)),
        None: [7] * 20 + [9] * 20,
        "tied": [1] + [2] * 9,
    }
    rows = [
        (key, None, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    rows.append(("no values", None, None))
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_same_rows(
        median_by_key(spark.createDataFrame(rows, SERIES_SCHEMA), ["key"], "value"),
        expected,
    )


def test_deadband_compares_against_last_recorded_value(spark):
    rng = Random(3)
    rows = [("drifts", at(hour), 1000 + 3 * hour) for hour in range(300)]
    rows += [(None, at(rng.randrange(300)), rng.randrange(88, 113)) for _ in range(300)]
    rows += [
        ("extreme", at(hour), rng.choice([-4, 0, 0, 2**63 - 1]))
        for hour in range(0, 300, 9)
    ]
    expected = []
    for key, series in series_by_key(rows).items():
        versions = []
        for time, value in series:
            if not versions or 10 * abs(value - versions[-1][3]) > versions[-1][3]:
                versions.append([key, time, None, value, 0])
            versions[-1][4] += 1
        for previous_version, next_version in zip(versions, versions[1:]):
            previous_version[2] = next_version[1]
        expected += versions
    assert_same_rows(
        build_deadband_history(
            spark.createDataFrame(rows, SERIES_SCHEMA), ["key"], "time", "value", 10
        ),
        expected,
    )


def test_as_of_join_handles_overlapping_versions(spark):
    rng = Random(4)

    def random_timestamp():
        return at(0) + timedelta(
            microseconds=rng.randrange(-40, 40) * rng.choice([1, 1, 10**6, 10**14])
        )

    versions = [
        (
            rng.choice(["a", None]),
            random_timestamp(),
            random_timestamp(),
            rng.choice([None, 1, 2]),
        )
        for _ in range(120)
    ]
    versions += [
        ("a", at(0), None, 3),
        ("b", at(0), at(0) + timedelta(microseconds=1), 4),
    ]
    points = {
        (rng.choice(["a", None, "b", "unknown"]), random_timestamp())
        for _ in range(300)
    } | {("b", at(0)), ("a", None)}
    expected = []
    for key, time in points:
        valid_versions = [
            (start, size)
            for version_key, start, end, size in versions
            if time
            and version_key == key
            and start <= time
            and (end is None or end > time)
        ]
        expected.append(
            (key, time, *max(valid_versions, key=nulls_lowest, default=(None, None)))
        )
    history_df = spark.createDataFrame(
        versions,
        "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, size int",
    )
    points_df = spark.createDataFrame(list(points), "key string, time timestamp_ntz")
    assert_same_rows(
        join_versions_as_of(points_df, history_df, ["key"], "time", ["size"]), expected
    )


def test_connected_components_handle_chains_stars_and_cycles(spark):
    chain = list(range(20))
    Random(5).shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(200, leaf) for leaf in range(100, 130)]
    edges += [(300, 301), (301, 302), (302, 300), (300, 301), (400, 400)]
    expected = [(node, 0) for node in range(1, 20)] + [
        (node, 100) for node in [*range(101, 130), 200]
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "one int, other int"), "one", "other"
    )
    assert_same_rows(roots_df, [*expected, (301, 300), (302, 300)])


def test_late_arriving_row_merges_two_sessions(spark):
    def add_events(sessions_df, hours):
        events_df = spark.createDataFrame(
            [(None, at(hour), 0) for hour in hours] + [(None, None, 0)], SERIES_SCHEMA
        )
        return extend_sessions(
            sessions_df, events_df, ["key"], "time", timedelta(hours=36)
        )

    initial_df = add_events(None, [0, 36, 36, 108, 144.001])
    session_after_gap = (None, at(144.001), at(144.001), 1)
    assert_same_rows(
        initial_df,
        [(None, at(0), at(36), 3), (None, at(108), at(108), 1), session_after_gap],
    )
    assert_same_rows(
        add_events(initial_df, [1, 72]), [(None, at(0), at(108), 6), session_after_gap]
    )


def test_salted_join_balances_tasks_when_both_sides_are_skewed(
    spark, as_if_large, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    left = [(None, i) for i in range(90)] + [("rare", 1), ("rare", 1), ("left only", 2)]
    right = [(None, i) for i in range(70)] + [("rare", None), ("right only", 3)]
    input_dfs = spark.createDataFrame(
        left, "key string, a long"
    ), spark.createDataFrame(right, "key string, b long")
    joined_rows = (
        salted_join(*input_dfs, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = Counter(
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key
    )
    assert Counter(row[:-1] for row in joined_rows) == expected
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 3
