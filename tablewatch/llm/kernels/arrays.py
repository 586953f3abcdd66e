"""Helpers for texts stored as a flat array with offsets: item ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

# Odd 64-bit multipliers with well-mixed bits, from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: the distinct tokens, the token IDs in text order, and each text's offsets into them."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string array."""
    encoded = to_byte_buffers(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(encoded, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are Unicode letters."""
    return np.char.isalpha(codes.view("<U1"))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers. Sorting is several times faster here than hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[change_mask(sorted_values)]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    parent_idx: np.ndarray, num_lists: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists. The values must already be sorted by ``parent_idx``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_idx, np.arange(num_lists + 1)).astype(np.int32), values
    )


def iter_blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Iterate over consecutive slices of items, each exceeding ``limit`` by at most the size of its last item."""
    starts = np.flatnonzero(change_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(sizes)]))


def iter_text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split texts into blocks by byte length using ``iter_blocks``."""
    return iter_blocks(pc.binary_length(texts).to_numpy(), limit)


def map_blocks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, limit: int = BLOCK_BYTES
) -> pa.Array:
    """Apply a function block by block, so that its temporary arrays do not grow with the batch size."""
    return pa.concat_arrays(
        [func(texts[block]) for block in iter_text_blocks(texts, limit)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values. Zero maps to zero."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= MIX_MULTIPLIER
    return values


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view with one ``dtype`` value starting at every byte offset."""
    return np.ndarray(
        (max(len(data) - np.dtype(dtype).itemsize + 1, 0),), dtype, data, strides=(1,)
    )


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` bytes (8, 16, 32, ...) by repeated doubling. The high bits are the best mixed."""
    hashes = mix64(sliding_view(data, "<u8"))
    current_width = 8
    while current_width < width:
        hashes = mix64(hashes[:-current_width]) + hashes[current_width:]
        current_width = 2 * current_width
    return hashes


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the non-whitespace bytes that follow ASCII whitespace."""
    is_whitespace = (data == 32) | (data - np.uint8(9) <= 4)
    starts = np.zeros(len(data), bool)
    starts[1:] = is_whitespace[:-1] & ~is_whitespace[1:]
    return starts


def tokenize_texts(
    texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray] = word_starts
) -> Tokens:
    """Split strings before each byte marked by ``boundary_fn``; by default, into words with trailing whitespace.

    Tokens are dictionary-encoded, so callers can process each distinct token once instead of once per occurrence.
    """
    data, offsets = to_byte_buffers(texts)
    is_boundary = np.append(boundary_fn(data), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = from_byte_buffers(data, bounds).view(pa.string()).dictionary_encode()
    return Tokens(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )
