"""Test set-based replay against hand-computed results and a sequential reference implementation."""

from decimal import Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewatch.operators.batches import find_pending_batches
from tablewatch.operators.replay import replay_batches, replay_current
from tablewatch.schemas import CURRENT_COLUMNS
from tests import awkward, sequential
from tests.builders import (
    GROUPS,
    at,
    frame,
    make_history_df,
    make_log_df,
    named,
    observation,
    version,
)
from tests.compare import assert_same_rows


def assert_matches_sequential_replay(spark, log_rows, current_rows, history_rows):
    expected_current, expected_history = sequential.replay(
        log_rows, current_rows, history_rows, {"sales", "sales_prep"}
    )
    current_df = frame(spark, CURRENT_COLUMNS, current_rows)
    result = replay_batches(
        make_log_df(spark, log_rows),
        current_df,
        make_history_df(spark, history_rows),
        GROUPS,
    )
    assert_same_rows(result.current, expected_current)
    assert_same_rows(
        result.history.select(sequential.COMPARED_HISTORY_COLUMNS), expected_history
    )


def test_three_batch_replay_builds_expected_current_and_history(spark):
    log_rows = [observation("gone", 1)]
    for hour, size, unsorted in ((1, 10, None), (2, 20, None), (3, 10, Decimal(5))):
        log_rows += [
            observation("returns", hour, size_mb=size),
            observation("drifts", hour, stats_off=Decimal(hour)),
            observation("fills", hour, unsorted=unsorted),
            observation("ignored", hour, schema_name="scratch"),
        ]
    current_df, history_df = replay_batches(
        make_log_df(spark, log_rows), None, None, GROUPS
    )
    periods = [
        ("returns", 1, 2),
        ("returns", 2, 3),
        ("returns", 3, None),
        ("drifts", 1, None),
    ]
    periods += [("fills", 1, 3), ("fills", 3, None), ("gone", 1, None)]
    expected_history = [
        (name, at(start), at(start), end and at(end)) for name, start, end in periods
    ]
    assert_same_rows(
        history_df.select("table_name", "last_analyzed_at", "valid_from", "valid_to"),
        expected_history,
    )
    expected_current = [
        ("returns", None, at(3)),
        ("drifts", 3, at(3)),
        ("fills", None, at(3)),
        ("gone", None, at(1)),
    ]
    assert_same_rows(
        current_df.select(
            "table_name", "table_statistics_freshness", "last_analyzed_at"
        ),
        expected_current,
    )
    assert_same_rows(
        replay_current(make_log_df(spark, log_rows), None, GROUPS), current_df
    )


def test_batch_spanning_watermark_is_ordered_by_first_pending_row(spark):
    log_df = make_log_df(
        spark,
        [
            observation("a", 1),
            observation("a", 1, observed_at=at(4)),
            observation("b", 3),
        ],
    )
    pending_df = find_pending_batches(
        log_df, frame(spark, CURRENT_COLUMNS, [named("a", last_analyzed_at=at(2))])
    )
    assert_same_rows(pending_df, [(3, at(3), 1, at(2)), (1, at(4), 2, at(2))])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_batch_id", [None, 5])
def test_replay_handles_hot_key_with_null_or_single_batch_id(spark, hot_batch_id):
    log_rows = [
        observation("hot", hour, batch_id=hot_batch_id, size_mb=hour)
        for hour in range(5, 45)
    ]
    assert_matches_sequential_replay(
        spark, [*log_rows, observation("other", 1)], [], []
    )


@pytest.mark.parametrize("seed", [2, 3])
def test_matches_sequential_replay_on_edge_case_logs(spark, seed):
    rng = Random(seed)
    assert_matches_sequential_replay(
        spark,
        awkward.generate_log_rows(rng),
        awkward.generate_current_rows(rng),
        awkward.generate_history_rows(rng),
    )


_tables = st.sampled_from(["a", "b", None])
_hours = st.integers(0, 9)
_sizes = st.sampled_from([1, 2, None])
_schemas = st.sampled_from(["sales", "scratch"])
_times = _hours.map(at)
_observations = st.builds(
    observation,
    _tables,
    _hours,
    size_mb=_sizes,
    observed_at=_times,
    schema_name=_schemas,
)
_stored_rows = st.builds(
    named, _tables, table_size_mb=_sizes, last_analyzed_at=st.integers(0, 3).map(at)
)
_versions = st.builds(
    version, _tables, st.integers(-3, 5), st.none() | _hours, table_size_mb=_sizes
)


@settings(max_examples=6)
@given(
    st.lists(_observations, min_size=15),
    st.lists(_stored_rows, max_size=4),
    st.lists(_versions, max_size=6),
)
def test_matches_sequential_replay_on_arbitrary_logs(spark, log, current, history):
    assert_matches_sequential_replay(spark, log, current, history)
