"""Unit tests for executor-side kernels, run without a Spark session."""

import subprocess
import sys
from collections import Counter
from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from tablewatch.kernels import deadband, descents, footers, gaussian

SIZES = st.lists(st.integers(-2, 3) | st.integers(80, 130), min_size=1, max_size=40)


@given(SIZES, st.integers(1, 9), st.sampled_from([0, 10, 50]))
def test_anchors_from_slice_summaries_match_sequential_scan(
    values, slice_rows, percent
):
    expected, anchor = [], 0
    for i, value in enumerate(values):
        if i and i % slice_rows == 0:
            expected.append((i // slice_rows, anchor, values[anchor]))
        if 100 * abs(value - values[anchor]) > percent * values[anchor]:
            anchor = i
    positions = range(len(values))
    series = pa.table(
        {
            "slice": [i // slice_rows for i in positions],
            "_at": positions,
            "_value": values,
        }
    )
    slices = [series.slice(start, slice_rows) for start in positions[::slice_rows]]
    exits = pa.concat_tables(
        deadband.compute_slice_exits(rows, percent) for rows in slices
    )
    exits = exits.append_column(
        "_starts", pa.array([i == 0 for i in range(exits.num_rows)])
    )
    entry_anchors = deadband.entering_anchors(exits.to_batches(3), "slice", percent)
    assert [
        (row["slice"], row["_at"], row["_value"])
        for batch in entry_anchors
        for row in batch.to_pylist()
    ] == expected


@given(st.lists(st.none() | st.integers(0, 3), min_size=1))
def test_contiguous_runs_split_at_file_boundaries_and_row_index_gaps(keys):
    count = len(keys)
    file_ids = [1] * count + [2] * 2 * count
    row_indices = [*range(2 * count), *range(count)]
    batch = pa.record_batch(
        [file_ids, row_indices, pa.array(keys * 3, pa.int64())], ["file", "row", "key"]
    )
    expected = sum(None not in pair and pair[1] < pair[0] for pair in pairwise(keys))
    [run_summaries] = descents.summarize_stretches(iter([batch]))
    assert run_summaries["descents"].to_pylist() == [expected] * 3


def test_kernels_unpickle_without_tablewatch_installed(tmp_path):
    kernels = [
        deadband.version_pieces,
        descents.summarize_stretches,
        footers.column_totals,
        gaussian.fit_models,
    ]
    script = "import pickle, sys; sys.modules['tablewatch'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(kernels),
        cwd=tmp_path,
        check=True,
    )


@given(
    st.lists(
        SIZES | st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1), min_size=1
    ),
    st.integers(1, 30),
)
def test_deadband_versions_match_sequential_scan(series, batch_rows):
    rows = [
        {"_starts": i == 0, "_value": value}
        for values in series
        for i, value in enumerate(values)
    ]
    expected = Counter()
    actual = Counter()
    anchor = None
    for time, row in enumerate(rows):
        if row["_starts"] or 100 * abs(row["_value"] - anchor) > 10 * anchor:
            valid_from, anchor = time, row["_value"]
        expected[valid_from, anchor] += 1
    table = pa.Table.from_pylist(
        [row | {"_at": time, "_weight": 1} for time, row in enumerate(rows)]
    )
    for batch in deadband.version_pieces(table.to_batches(batch_rows), percent=10):
        for segment in batch.to_pylist():
            actual[segment["_at"], segment["_value"]] += segment["_weight"]
    assert actual == expected
