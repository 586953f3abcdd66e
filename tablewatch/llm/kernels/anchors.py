"""Assign each fixed-length window of a text an anchor (minimizer) that depends only on the window's bytes."""

import numpy as np
import pyarrow as pa

from tablewatch.llm.kernels.arrays import (
    change_mask,
    distinct,
    to_byte_buffers,
    to_list_array,
    rolling_hashes,
    to_struct_array,
)

_SLICE_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)
_MAX_RUN_LENGTH = 512


def find_anchor_runs(texts: pa.Array, length: int) -> pa.Array:
    """Return each text's runs of consecutive windows sharing an anchor: ``anchor``, ``start``, ``windows``, ``recurs``.

    The anchor is the minimum rolling hash in the window (its minimizer), so equal windows have equal anchors. Two
    windows in the same run can be equal only if the anchor occurs more than once in the run (``recurs``).
    """
    data, offsets = to_byte_buffers(texts)
    slice_runs = [
        _find_slice_runs(data, offsets, base, length)
        for base in range(0, len(data) - length + 1, _SLICE_BYTES)
    ]
    anchors, starts, counts, recurs = np.concatenate(
        [np.zeros((4, 0), np.int64), *slice_runs], axis=1
    )
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[text_idx + 1]
    runs = to_struct_array(
        anchor=anchors,
        start=(starts - offsets[text_idx]).astype(np.int32),
        windows=counts.astype(np.int32),
        recurs=recurs.astype(bool),
    )
    return to_list_array(
        text_idx[in_bounds], len(texts), runs.filter(pa.array(in_bounds))
    )


def _find_slice_runs(
    data: np.ndarray, offsets: np.ndarray, base: int, length: int
) -> np.ndarray:
    width = 32 if length >= 96 else 16 if length >= 48 else 8
    hashes = rolling_hashes(data[base : base + _SLICE_BYTES + length - 1], width)
    minimizers = _sliding_min(
        (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64),
        length - width + 1,
    )

    change_idx = np.flatnonzero(change_mask(minimizers))
    run_bounds = change_idx[
        change_mask(
            hashes[minimizers[change_idx] & _POSITION_MASK],
            change_idx // _MAX_RUN_LENGTH,
        )
    ]
    text_bounds = (
        offsets[
            slice(*np.searchsorted(offsets, [base, base + len(minimizers) + length]))
        ]
        - base
    )
    starts = distinct(
        np.concatenate([run_bounds, text_bounds, text_bounds - length + 1])
    )
    starts = starts[(starts >= 0) & (starts < len(minimizers))]
    counts = np.diff(starts, append=len(minimizers))
    anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
    return np.stack(
        [
            anchors,
            starts + base,
            counts,
            minimizers[starts] != minimizers[starts + counts - 1],
        ]
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
