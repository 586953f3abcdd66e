"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file or directory in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def nulls_lowest(values: Iterable) -> tuple:
    """Return a sort key that matches Spark's ascending order: by each value in turn, with nulls first."""
    return tuple((value is not None, value) for value in values)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both sides have the same rows, including duplicates. Only floats are compared with a tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    relation = connection.sql(sql)
    types = [
        _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in relation.types
    ]
    mismatches = [
        pair
        for pair in zip(df.dtypes, zip(relation.columns, types), strict=True)
        if pair[0] != pair[1]
    ]
    assert not mismatches, mismatches
    assert_same_rows(df, relation.fetchall())


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    row_tuples = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    return sorted(row_tuples, key=lambda row: nulls_lowest(map(_round_for_sort, row)))


def _round_for_sort(value: object) -> object:
    return f"{value:.6g}" if isinstance(value, float) else value


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
