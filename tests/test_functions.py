"""Tests for column expressions."""

import zlib
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from tablewatch.functions import casts, identity, numbers, packed, times
from tablewatch.functions.columns import changed_columns, row_changed
from tests.builders import at


@pytest.fixture(scope="module")
def evaluate(spark):
    """Provide a helper that evaluates an expression on rows with a given schema and returns the values in order."""

    def run(expression, schema, rows):
        df = spark.createDataFrame(
            [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [row[0] for row in df.select(expression).collect()]

    return run


def test_cast_varchar_truncates_by_code_point(evaluate):
    emoji = "\U0001f4e6"
    assert evaluate(casts.cast_varchar("x", 2), "x string", [emoji * 3, " ", None]) == [
        emoji * 2,
        " ",
        None,
    ]


def test_numbers_round_half_away_from_zero(evaluate):
    midpoints = [Decimal("2.5"), Decimal("-2.5"), Decimal("12.345"), None]
    assert evaluate(
        casts.cast_integer("x", LongType()), "x decimal(9,3)", midpoints
    ) == [3, -3, 12, None]
    assert evaluate(casts.cast_decimal("x", 5, 2), "x decimal(9,3)", midpoints[2:]) == [
        Decimal("12.35"),
        None,
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_overflow_fails_with_or_without_ansi_mode(evaluate, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(SparkRuntimeException, match="999.995 does not fit"):
        evaluate(casts.cast_decimal("x", 5, 2), "x decimal(9,3)", [Decimal("999.995")])
    with pytest.raises(SparkRuntimeException, match="does not fit int"):
        evaluate(casts.cast_integer("x", IntegerType()), "x long", [2**31])


def test_batch_id_is_floored_epoch_seconds(evaluate):
    timestamps = [
        datetime(2024, 1, 1, 0, 0, 0, 900_000),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        at(2.5),
    ]
    assert evaluate(
        identity.batch_id_from_time("t"), "t timestamp_ntz", timestamps
    ) == [1704067200, -1, 1741487400]


def test_timestamps_in_dst_gap_are_preserved(evaluate):
    timestamp_strings = ["2025-03-09 02:30:00.000000", "2025-03-09 02:30:00.120000"]
    assert (
        evaluate(
            times.format_time(times.parse_time("x")), "x string", timestamp_strings
        )
        == timestamp_strings
    )
    instant = F.timestamp_seconds("x")
    assert evaluate(times.instant_to_utc(instant), "x long", [1741487400]) == [at(2.5)]


def test_parse_time_returns_null_for_invalid_or_malformed_timestamps(evaluate):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01T00:00:00",
        "2025-01-01",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        " 2025-01-01 00:00:00",
        "2025-01-01 00:00:00Z",
        "2025-01-01 00:00:00.",
        "2025-01-01 23:59:60",
    ]
    assert set(evaluate(times.parse_time("x"), "x string", invalid)) == {None}


def test_run_time_is_utc_and_evaluated_once(spark):
    assert times.resolve_run_time(
        datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2025, 1, 1)
    now = times.utc_now()
    first, second = (spark.range(1).select(now).first()[0] for _ in range(2))
    assert first == second
    assert abs(first.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=1)


def test_version_ids_are_unique_when_concatenated_keys_collide(evaluate):
    names = [
        ("ab", "c"),
        ("a", "bc"),
        ("a|1:b", "c"),
        ("a", "b|1:c"),
        ("", "abc"),
        (None, "abc"),
        ("abc", None),
    ]
    assert evaluate(
        identity.table_key("a", "b"), "a string, b string", names[:2] + names[-1:]
    ) == ["abc", "abc", None]
    ids = evaluate(
        identity.version_id(["a", "b"], times.time_literal(at(0))),
        "a string, b string",
        names,
    )
    assert len(set(ids)) == len(names)


def test_fingerprint_is_crc32_of_names_and_epoch_seconds(evaluate):
    fingerprints = evaluate(
        identity.table_fingerprint(["a"], "t"),
        "a string, t timestamp_ntz",
        [("café", at(2.5))],
    )
    assert fingerprints == [zlib.crc32("café|1741487400".encode())]


def test_change_detection_is_null_safe(evaluate):
    schema = "old struct<a: int, b: int>, new struct<a: int, b: int>"
    pairs = [((None, 1), (None, 1)), ((None, 1), (1, 1)), ((1, None), (None, 1))]
    old, new = F.col("old"), F.col("new")
    assert evaluate(row_changed(old, new, ["a", "b"]), schema, pairs) == [
        False,
        True,
        True,
    ]
    assert evaluate(changed_columns(old, new, ["a", "b"]), schema, pairs) == [
        [],
        ["a"],
        ["a", "b"],
    ]


def test_bytes_to_mib_rounds_up(evaluate):
    assert evaluate(
        numbers.bytes_to_mib("x"), "x long", [0, 1, 2**20, 2**20 + 1, 2**62 + 1]
    ) == [0, 1, 1, 2, 2**42 + 1]


@settings(max_examples=5)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**18)), min_size=30
    )
)
def test_ratios_are_rounded_exactly(evaluate, pairs):
    pairs = [*pairs, (1, 200), (-1, 200), (10**15 - 1, 2 * 10**17)]
    with localcontext(prec=60):
        expected = [
            (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
        ]
    ratio = numbers.rounded_ratio("a", "b", DecimalType(19, 2))
    assert evaluate(ratio, "a long, b long", [*pairs, (1, 0)]) == [*expected, None]


def test_parses_diststyle_and_sort_key_strings(evaluate):
    styles = ["AUTO(KEY(id))", "AUTO(AUTO(ALL))", "EVEN", "even", "KEY(id", None]
    assert (
        evaluate(packed.dist_kind("x"), "x string", styles)
        == ["KEY", "UNKNOWN", "EVEN"] + ["UNKNOWN"] * 3
    )
    keys = ["id", "AUTO(SORTKEY(id))", "AUTO(SORTKEY)", None]
    assert evaluate(packed.sort_column("x"), "x string", keys) == [
        "id",
        "id",
        None,
        None,
    ]
