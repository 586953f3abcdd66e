"""Tests that sketch-based reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tablewatch.profiling.contents import (
    estimate_column_cardinality,
    find_heavy_hitters,
)
from tablewatch.queries import growth, growth_sql, profiles, profiles_sql
from tests.compare import connect_duckdb


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_tables(spark, data_dir):
    counts = run_exact_query(data_dir, growth_sql.EXACT_DISTINCT_TABLES)
    expected = {
        row[:2]: (row[2], approx_count(row[3]), approx_count(row[4])) for row in counts
    }
    assert {
        row[:2]: row[2:]
        for row in growth.approx_distinct_tables(spark, data_dir).collect()
    } == expected


def test_size_quantiles(spark, data_dir):
    expected = {
        row[:2]: row[2]
        for row in run_exact_query(data_dir, growth_sql.SORTED_WEEKLY_SIZES)
    }
    actual = {
        row[:2]: row[2:]
        for row in growth.approx_size_quantiles(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        count, *quantiles = actual[key]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            tolerance = 0.01 * count + 1
            assert quantile in values
            assert (
                bisect_left(values, quantile) + 1 - tolerance
                <= probability * count
                <= bisect_right(values, quantile) + tolerance
            )


def test_column_cardinality(spark, data_dir):
    counts = run_exact_query(data_dir, profiles_sql.EXACT_CARDINALITIES)
    expected = {
        row[:2]: (row[2], row[3], approx_count(row[4]) if row[4] else 0)
        for row in counts
    }
    assert {
        row[:2]: row[2:]
        for row in profiles.approx_column_cardinality(spark, data_dir).collect()
    } == expected


def test_heavy_hitters(spark, data_dir):
    counts = {
        row[:2]: row[2] for row in run_exact_query(data_dir, profiles_sql.VALUE_COUNTS)
    }
    total = sum(count for (column, _), count in counts.items() if column == "table_id")
    actual = {
        row[:2]: row for row in profiles.approx_heavy_keys(spark, data_dir).collect()
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.02 * total
    }
    for key, row in actual.items():
        assert counts[key] >= 0.01 * total and row.total_rows == total
        assert row.approx_rows == pytest.approx(counts[key], abs=0.005 * total)


def test_sketches_merge_across_partition_groups(spark):
    value_expr = "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS value"
    df = spark.range(30_000, numPartitions=300).selectExpr(
        value_expr, "CAST(NULL AS STRING) AS nothing"
    )
    expected = {
        "value": (30_000, 3000, approx_count(24_001)),
        "nothing": (30_000, 30_000, 0),
    }
    assert {
        row[0]: row[1:] for row in estimate_column_cardinality(df).collect()
    } == expected
    heavy_hitters = {
        row[:2]: row.approx_rows for row in find_heavy_hitters(df, df.columns).collect()
    }
    assert heavy_hitters == pytest.approx(
        {("value", None): 3000, ("value", "-1"): 3000, ("nothing", None): 30_000},
        abs=150,
    )
