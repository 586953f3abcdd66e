"""Suffix sorting by prefix-free parsing (Boucher et al., "Prefix-free parsing for building big BWTs", 2019)."""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewatch.llm.kernels.arrays import (
    from_byte_buffers,
    change_mask,
    to_byte_buffers,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    sliding_view,
)

_TRIGGER_BYTES = 8
_MEAN_PHRASE_BYTES = 16
_COMPARE_BLOCK_BYTES = 1 << 20

# The separator hashes to zero, so it acts as a trigger without special handling.
SEPARATOR = bytes(_TRIGGER_BYTES)


def judge_passages(passages: pa.Table, length: int) -> pa.Table:
    """Find windows that duplicate an earlier window in the same shard.

    Takes passages (``doc``, ``start``, ``data``, ``spread``) and returns runs of windows (``doc``, ``start``,
    ``windows``, ``data``). Runs with null ``data`` are duplicates. The remaining windows of ``spread`` passages may
    still duplicate an earlier window in another shard, so they are returned with their bytes.
    """
    is_id_missing, doc_id, fingerprint = passages["doc"].flatten()
    sort_keys = [is_id_missing, doc_id.fill_null(0), fingerprint, passages["start"]]
    passages = passages.take(
        np.lexsort([np.asarray(column) for column in reversed(sort_keys)])
    ).combine_chunks()
    data = passages["data"].chunk(0).cast(pa.binary())
    joined, offsets = to_byte_buffers(pc.binary_join_element_wise(b"", data, SEPARATOR))
    text = np.append(joined, np.frombuffer(SEPARATOR, np.uint8))
    data_starts = offsets[:-1] + len(SEPARATOR)
    window_counts = pc.binary_length(data).to_numpy() - length + 1
    starts = concat_ranges(data_starts, window_counts)
    is_duplicate = _find_duplicate_windows(text, starts, length)

    passage_idx = parent_indices(sizes_to_offsets(window_counts))
    run_starts = np.flatnonzero(change_mask(passage_idx, is_duplicate))
    run_lengths = np.diff(run_starts, append=len(starts))
    should_emit = (
        is_duplicate[run_starts]
        | np.asarray(passages["spread"])[passage_idx[run_starts]]
    )
    run_starts = run_starts[should_emit]
    run_lengths = run_lengths[should_emit]
    passage_idx = passage_idx[run_starts]
    byte_counts = np.where(is_duplicate[run_starts], 0, run_lengths + length - 1)
    unresolved = from_byte_buffers(
        text[concat_ranges(starts[run_starts], byte_counts)],
        sizes_to_offsets(byte_counts),
    )
    return pa.table(
        {
            "doc": passages["doc"].take(passage_idx),
            "start": (
                passages["start"].to_numpy()[passage_idx]
                + starts[run_starts]
                - data_starts[passage_idx]
            ).astype(np.int32),
            "windows": run_lengths.astype(np.int32),
            "data": pc.if_else(is_duplicate[run_starts], None, unresolved),
        }
    )


def argsort_suffixes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``starts`` by suffix. ``text`` must begin and end with ``SEPARATOR``.

    A phrase spans from one trigger through the next. No phrase suffix longer than a trigger is a prefix of another,
    so text suffixes can be ordered by phrase suffix, with ties broken by the rest of the parse. Byte-level sorting
    is needed only for the dictionary of deduplicated phrases.
    """
    triggers = np.flatnonzero(
        rolling_hashes(text, _TRIGGER_BYTES) < np.uint64(2**64 // _MEAN_PHRASE_BYTES)
    )
    sizes = np.diff(triggers) + _TRIGGER_BYTES
    phrases = from_byte_buffers(
        text[concat_ranges(triggers[:-1], sizes)], sizes_to_offsets(sizes)
    ).dictionary_encode()
    dictionary, bounds = to_byte_buffers(phrases.dictionary)
    parse = bounds[phrases.indices.to_numpy()]

    phrase_idx = np.searchsorted(triggers, starts, "right") - 1
    dictionary_offsets = parse[phrase_idx] + starts - triggers[phrase_idx]
    needs_rank = np.zeros(len(dictionary), bool)
    needs_rank[dictionary_offsets] = needs_rank[parse] = True
    dictionary_rank = _dictionary_ranks(dictionary, bounds, np.flatnonzero(needs_rank))
    next_suffix_rank = np.append(_parse_ranks(dictionary_rank[parse])[1:] + 1, 0)
    return np.argsort(
        dictionary_rank[dictionary_offsets] << 32 | next_suffix_rank[phrase_idx]
    )


def _find_duplicate_windows(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Flag all but the first occurrence of each window. Identical windows are adjacent in suffix order."""
    order = argsort_suffixes(text, starts)
    windows = sliding_view(text, f"S{length}")
    step = _COMPARE_BLOCK_BYTES // length + 1
    is_group_start = np.ones(len(order), bool)
    for block_start in range(1, len(order), step):
        sorted_windows = windows[starts[order[block_start - 1 : block_start + step]]]
        is_group_start[block_start : block_start + step] = (
            sorted_windows[1:] != sorted_windows[:-1]
        )
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = False
    return is_duplicate


def _dictionary_ranks(
    dictionary: np.ndarray, bounds: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute the dictionary's inverse suffix array at ``starts``.

    Suffixes end at their phrase boundary, and equal suffixes share a rank.
    """
    words = sliding_view(np.append(dictionary, np.zeros(4, np.uint8)), ">u4")
    ends = bounds[np.searchsorted(bounds, starts, "right")]

    def get_byte_key(
        tied: np.ndarray, step: int, _: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = starts[tied] + 4 * step
        remaining_bytes = ends[tied] - positions
        excess_bits = 8 * np.maximum(4 - remaining_bytes, 0)
        return (
            words[positions].astype(np.int64) >> excess_bits << excess_bits,
            remaining_bytes > 4,
        )

    ranks = np.zeros(len(dictionary), np.int64)
    ranks[starts] = _refine_ranks(len(starts), get_byte_key)
    return ranks


def _parse_ranks(parse: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of the parse by prefix doubling."""

    def get_rank_key(
        tied: np.ndarray, step: int, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = tied + (1 << step >> 1)
        in_bounds = positions < len(parse)
        return (
            parse[tied]
            if not step
            else np.where(in_bounds, ranks.take(positions, mode="clip") + 1, 0)
        ), in_bounds

    return _refine_ranks(len(parse), get_rank_key)


def _refine_ranks(
    count: int, next_key: Callable[..., tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Rank items by breaking ties on successive 32-bit keys until no ties or keys remain."""
    ranks = np.zeros(count, np.int64)
    tied = np.arange(count)
    for step in itertools.count():
        if not len(tied):
            break
        key, has_more = next_key(tied, step, ranks)
        key = ranks[tied] << 32 | key
        order = np.argsort(key)
        tied, key, position = tied[order], key[order], np.arange(len(tied))
        is_run_start = change_mask(key)
        ranks[tied] += np.maximum.accumulate(
            position * is_run_start
        ) - np.maximum.accumulate(position * change_mask(key >> 32))
        tied = tied[
            has_more[order] & ~(is_run_start & np.append(is_run_start[1:], True))
        ]
    return ranks
