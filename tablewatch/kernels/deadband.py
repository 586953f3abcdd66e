"""Sequential kernels for deadband history, where each value is compared with the last *retained* value.

The retained value is the *anchor*. Inputs have a time ``_at``, an integer ``_value`` and any other columns, which
are passed through. ``_starts`` marks the first row of a series. All comparisons use exact integer arithmetic.

The computation is vectorized: for every row in a batch, find the first later row outside its band, then follow
those links by pointer doubling.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def version_pieces(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted rows into one row per version and batch.

    ``_at`` and ``_value`` come from the anchor, ``_weight`` is summed and ``_until`` is set for versions that
    end within the batch.
    """
    carryover = []
    for batch in filter(len, batches):
        batch = (
            batch
            if batch["_starts"][0].as_py()
            else pa.concat_batches([*carryover, batch])
        )
        start_flags = np.append(_to_int64_array(batch["_starts"]), 1)
        series_offsets = np.flatnonzero(start_flags)
        next_series = series_offsets[
            np.searchsorted(series_offsets, np.arange(len(batch)), "right")
        ]
        anchor_indices = _follow_links(
            np.minimum(
                _find_band_exits(_to_int64_array(batch["_value"]), percent), next_series
            )
        )
        versions = batch.take(anchor_indices[:-1])
        next_indices = anchor_indices[1:]
        carryover = [_with_int_columns(versions[-1:], _weight=[0])]
        versions = _with_int_columns(
            versions,
            _weight=np.add.reduceat(
                _to_int64_array(batch["_weight"]), anchor_indices[:-1]
            ),
        )
        yield versions.append_column(
            "_until",
            batch["_at"].take(
                pa.array(next_indices, mask=start_flags[next_indices] > 0)
            ),
        )


def stretch_exits(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``compute_slice_exits`` to each series segment within a batch, to avoid buffering an entire slice."""
    for batch in filter(len, batches):
        bounds = sorted(
            {0, *np.flatnonzero(_to_int64_array(batch["_starts"])).tolist(), len(batch)}
        )
        for start, stop in pairwise(bounds):
            yield compute_slice_exits(batch[start:stop], percent)


def compute_slice_exits(
    rows: pa.Table | pa.RecordBatch, percent: int
) -> pa.Table | pa.RecordBatch:
    """Precompute the outgoing anchor of consecutive rows of a series for any possible incoming anchor.

    Only a new running minimum or maximum can be the first row outside the incoming anchor's band, and only until the
    value range is wider than any band. Return these candidates, each with ``_exit_at`` and ``_exit_value``: the final
    anchor if that row opens a version. ``_opens`` marks the first candidate. The band's width bounds their count.
    """
    values = _to_int64_array(rows["_value"])
    exit_indices = _find_band_exits(values, percent)
    exit_indices = np.where(
        exit_indices < len(values), exit_indices, np.arange(len(values))
    )
    while (exit_indices[exit_indices] != exit_indices).any():
        exit_indices = exit_indices[exit_indices]
    cum_min = np.minimum.accumulate(values)
    cum_max = np.maximum.accumulate(values)
    candidates = np.flatnonzero(
        np.append(True, (cum_min[1:] < cum_min[:-1]) | (cum_max[1:] > cum_max[:-1]))
    )
    exceeds_band = cum_max[candidates].astype(object) * (100 - percent) > cum_min[
        candidates
    ].astype(object) * (100 + percent)
    candidates = candidates[: np.append(exceeds_band, True).argmax() + 1]
    exits = rows.take(candidates).append_column("_opens", pa.array(candidates == 0))
    for name in ("_at", "_value"):
        exits = exits.append_column(
            f"_exit{name}", rows[name].take(exit_indices[candidates])
        )
    return exits


def entering_anchors(
    batches: Iterator[pa.RecordBatch], slice_col: str, percent: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted ``compute_slice_exits`` rows and yield each slice's incoming anchor as ``_at`` and ``_value``."""
    anchor_time = anchor_value = current_slice = None
    exit_found = False
    for batch in filter(len, batches):
        col_names = (
            "_starts",
            "_opens",
            slice_col,
            "_value",
            "_exit_at",
            "_exit_value",
        )
        start_flags, open_flags, slices, values, exit_times, exit_values = (
            _to_int64_array(batch[name]) for name in col_names
        )
        incoming_anchors = []
        for start, stop in pairwise(
            sorted({0, *np.flatnonzero(open_flags).tolist(), len(batch)})
        ):
            if not start_flags[start] and slices[start] != current_slice:
                incoming_anchors.append((start, anchor_time, anchor_value))
            current_slice = slices[start]
            exit_found = exit_found and not open_flags[start]
            if not exit_found:
                lower, upper = (
                    (1, 0)
                    if start_flags[start]
                    else _band_bounds(anchor_value, percent)
                )
                out_of_band = start + np.flatnonzero(
                    (values[start:stop] < lower) | (values[start:stop] > upper)
                )
                if len(out_of_band):
                    anchor_time = exit_times[out_of_band[0]]
                    anchor_value = exit_values[out_of_band[0]]
                    exit_found = True
        row_indices, anchor_times, anchor_values = (
            np.array(incoming_anchors, np.int64).reshape(-1, 3).T
        )
        yield _with_int_columns(
            batch.take(row_indices), _at=anchor_times, _value=anchor_values
        )


def _band_bounds(anchors: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return overflow-safe inclusive bounds within ``percent`` of each anchor; negative anchors get an empty band."""
    tolerance = anchors // 100 * percent + anchors % 100 * percent // 100
    headroom = np.iinfo(np.int64).max - np.maximum(anchors, 0)
    return anchors - tolerance, anchors + np.minimum(np.maximum(tolerance, 0), headroom)


def _find_band_exits(values: np.ndarray, percent: int) -> np.ndarray:
    """Return the index of the first later row outside each row's band, or the row count if there is none.

    Uses min/max sparse tables: for decreasing k, skip 2^k rows whenever their minimum and maximum are within the band.
    """
    range_mins, range_maxs = [values], [values]
    while len(range_mins[-1]) > (half := 1 << len(range_mins) - 1):
        range_mins.append(np.minimum(range_mins[-1][:-half], range_mins[-1][half:]))
        range_maxs.append(np.maximum(range_maxs[-1][:-half], range_maxs[-1][half:]))
    lower, upper = _band_bounds(values, percent)
    exits = np.arange(1, len(values) + 1)
    for level in reversed(range(len(range_mins))):
        in_band = (range_mins[level].take(exits, mode="clip") >= lower) & (
            range_maxs[level].take(exits, mode="clip") <= upper
        )
        exits += (in_band & (exits < len(range_mins[level]))) * (1 << level)
    return exits


def _follow_links(next_indices: np.ndarray) -> np.ndarray:
    """Return the indices reachable from row 0 through the forward links, followed by the row count."""
    jumps = np.append(next_indices, len(next_indices))
    visited = np.zeros(1, np.int64)
    while visited[-1] < len(next_indices):
        visited = np.append(visited, jumps[visited])
        jumps = jumps[jumps]
    return visited[: np.searchsorted(visited, len(next_indices)) + 1]


def _to_int64_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).to_numpy()


def _with_int_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | list[int]
) -> pa.RecordBatch:
    for name, values in columns.items():
        field = batch.schema.field(name)
        batch = batch.set_column(
            batch.schema.get_field_index(name),
            field,
            pa.array(values, pa.int64()).cast(field.type),
        )
    return batch
