"""Content-defined chunking."""

import numpy as np
import pyarrow as pa

from tablewatch.llm.kernels.arrays import (
    distinct,
    to_byte_buffers,
    to_list_array,
    rolling_hashes,
    to_struct_array,
)

_WINDOW_BYTES = 16
_SLICE_BYTES = 1 << 16


def chunk_spans(texts: pa.Array, mean_bytes: int) -> pa.Array:
    """Return the ``start`` and ``size`` in bytes of each text's chunks. Empty texts have no chunks.

    A chunk ends where the rolling hash of the preceding bytes is below a threshold, unless the previous candidate
    boundary is too close. Both conditions depend only on local content, so identical passages get the same boundaries
    regardless of their position. Spans without a boundary are split every ``8 * mean_bytes`` bytes.
    """
    data, offsets = to_byte_buffers(texts)
    threshold = np.uint64((2**64 - 1) // mean_bytes)
    candidate_ends = [
        np.flatnonzero(
            rolling_hashes(
                data[base : base + _SLICE_BYTES + _WINDOW_BYTES - 1], _WINDOW_BYTES
            )
            < threshold
        )
        + base
        + _WINDOW_BYTES
        for base in range(0, len(data), _SLICE_BYTES)
    ]
    ends = np.concatenate([offsets[:0], *candidate_ends])
    text_start = offsets[np.searchsorted(offsets, ends) - 1]
    in_bounds = ends - _WINDOW_BYTES >= text_start
    ends = ends[in_bounds]
    text_start = text_start[in_bounds]
    gaps = np.minimum(np.diff(ends, prepend=0), ends - text_start)
    bounds = distinct(np.concatenate([offsets, ends[gaps >= mean_bytes // 8]]))

    max_bytes = 8 * mean_bytes
    forced_bounds = [
        np.arange(bounds[i], bounds[i + 1], max_bytes)
        for i in np.flatnonzero(np.diff(bounds) > max_bytes)
    ]
    bounds = distinct(np.concatenate([bounds, *forced_bounds]))
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    spans = to_struct_array(
        start=(bounds[:-1] - offsets[text_idx]).astype(np.int32),
        size=np.diff(bounds).astype(np.int32),
    )
    return to_list_array(text_idx, len(texts), spans)
