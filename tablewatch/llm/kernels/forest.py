"""MinHash signatures, bottom-up LSH forest traversal, and exact Jaccard similarity within a tile."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewatch.llm.kernels.arrays import (
    from_byte_buffers,
    iter_blocks,
    change_mask,
    tokenize_texts,
    distinct,
    to_byte_buffers,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    iter_text_blocks,
)

_HASH_BATCH_SIZE = 1 << 16
_MATRIX_CELLS = 1 << 22
_VERIFY_BLOCK_BYTES = 1 << 20


def minhash_signatures(
    texts: pa.Array, shingle_words: int, size: int, seed: int
) -> pa.Array:
    """Compute each text's MinHash signature, keeping one byte of the minimum for each of ``size`` hash functions."""
    vocabulary, word_ids, starts, offsets = _build_shingles(texts, shingle_words)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    word_hashes = np.append(vocab_hashes, np.uint64(0))[word_ids]
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for shift in range(shingle_words):
        shingle_hashes = mix64(shingle_hashes + word_hashes[starts + shift])
    shingle_hashes = (shingle_hashes >> np.uint64(32)).astype(np.uint32)

    multipliers = (
        np.random.default_rng(seed).integers(1 << 31, size=size, dtype=np.uint32) * 2
        + 1
    )
    min_hashes = np.empty((size, len(texts)), np.uint32)
    for block in iter_blocks(np.diff(offsets), _HASH_BATCH_SIZE):
        block_hashes = shingle_hashes[offsets[block.start] : offsets[block.stop]]
        text_starts = offsets[block] - offsets[block.start]
        permuted = np.empty_like(block_hashes)
        for row, multiplier in zip(min_hashes, multipliers):
            np.minimum.reduceat(
                np.multiply(block_hashes, multiplier, out=permuted),
                text_starts,
                out=row[block],
            )
    return from_byte_buffers(
        min_hashes.T.astype(np.uint8).ravel(), np.arange(len(texts) + 1) * size
    )


def find_trie_edges(
    entries: pa.RecordBatch, min_depth: int, min_agreement: int
) -> pa.RecordBatch:
    """Return (``text_id``, ``root``) edges linking texts whose signatures match in ``min_agreement`` or more positions.

    ``entries`` must hold complete tiles sorted by ``label``, so each trie node is a contiguous row range. The prefix
    length decreases from the full label to ``min_depth``, skipping nodes whose texts are already in one connected
    component. A node of near-duplicates is therefore resolved by comparing adjacent rows.
    """
    labels, signatures = (
        to_byte_buffers(entries[name])[0].reshape(len(entries), -1)
        for name in ("label", "signature")
    )
    prefix_lengths = np.append(
        0, np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
    )
    prefix_lengths[_tile_starts(entries)] = 0
    roots = child = np.arange(len(entries))
    for depth in range(labels.shape[1], min_depth - 1, -1):
        bounds = np.append(np.flatnonzero(prefix_lengths < depth), len(entries))
        node = parent_indices(bounds)
        left = _filter_unresolved_rows(np.arange(len(entries)), roots, bounds, node)
        for distance in itertools.count(1):
            left = left[left + distance < bounds[node[left] + 1]]
            if not len(left):
                break
            candidates = left[
                (roots[left] != roots[left + distance])
                & (child[left] != child[left + distance])
            ]
            matches = candidates[
                (signatures[candidates] == signatures[candidates + distance]).sum(
                    axis=1
                )
                >= min_agreement
            ]
            if len(matches):
                roots = _union_components(roots, matches, matches + distance)
                left = _filter_unresolved_rows(left, roots, bounds, node)
        child = node
    ids = entries["text_id"].to_numpy()
    root_ids = _min_component_ids(ids, roots)
    return pa.record_batch({"text_id": ids, "root": root_ids}).filter(
        pa.array(ids != root_ids)
    )


def verify_tiles(
    members: pa.RecordBatch, shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked text's exact ``links`` count within its tile and the minimum text ID in its component.

    ``members`` must hold complete tiles. Each link is weighted by the other text's ``copies``. A tile that spans two
    blocks counts only cross-block pairs.
    """
    bounds = np.append(np.flatnonzero(_tile_starts(members)), len(members))
    tile_bytes = np.add.reduceat(
        pc.binary_length(members["text"]).to_numpy().astype(np.int64), bounds[:-1]
    )
    for tiles in iter_blocks(tile_bytes, _VERIFY_BLOCK_BYTES):
        batch = members[bounds[tiles.start] : bounds[tiles.stop]]
        ids, copies, block, is_cross_block = (
            np.asarray(batch[name]) for name in ("text_id", "copies", "block", "across")
        )
        shingles, offsets = _shingle_sets(batch["text"], shingle_words)
        roots = np.arange(len(batch))
        links = np.zeros(len(batch), np.int64)
        for start, stop in itertools.pairwise(
            bounds[tiles.start : tiles.stop + 1] - bounds[tiles.start]
        ):
            adjacency = _jaccard(shingles, offsets[start : stop + 1]) >= threshold
            side = (
                block[start:stop] if is_cross_block[start] else np.arange(stop - start)
            )
            adjacency &= side[:, None] != side
            links[start:stop] = adjacency @ copies[start:stop]
            roots[start:stop] = start + _union_components(
                np.arange(stop - start), *np.nonzero(adjacency)
            )
        result = pa.record_batch(
            {"text_id": ids, "root": _min_component_ids(ids, roots), "links": links}
        )
        yield result.filter(pa.array(links > 0))


def is_near_centroid(
    groups: pa.Array,
    texts: pa.Array,
    samples: pa.Array,
    shingle_words: int,
    least: float,
) -> pa.Array:
    """Return a mask of texts whose Jaccard similarity to their group's centroid exceeds ``least``.

    The centroid is the set of shingles present in more than half of the group's sample texts.
    """
    order = np.argsort(groups.to_numpy(), kind="stable")
    is_near = np.empty(len(texts), bool)
    for rows in np.split(
        order, np.flatnonzero(change_mask(groups.to_numpy()[order]))[1:]
    ):
        sample = samples[rows[0]].values
        members = texts.take(rows)
        for block in iter_text_blocks(members, _VERIFY_BLOCK_BYTES):
            shingles, offsets = _shingle_sets(
                pa.concat_arrays([sample, members[block]]), shingle_words
            )
            offsets = offsets[len(sample) :]
            centroid = 2 * np.bincount(
                shingles[: offsets[0]], minlength=shingles.max() + 1
            ) > len(sample)
            intersection = np.diff(sizes_to_offsets(centroid[shingles])[offsets])
            is_near[rows[block]] = (
                intersection / (np.diff(offsets) + centroid.sum() - intersection)
                > least
            )
    return pa.array(is_near)


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``group`` and ``tile`` so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = np.flatnonzero(_tile_starts(batch))[-1]
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return change_mask(batch["group"].to_numpy(), batch["tile"].to_numpy())


def _build_shingles(
    texts: pa.Array, size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercase vocabulary, word IDs, shingle start indices into those IDs, and per-text shingle offsets.

    Each text's IDs are followed by ``size`` padding values of -1. A text of fewer than ``size`` words has one padded
    shingle.
    """
    tokens = tokenize_texts(texts)
    normalized = pc.utf8_lower(pc.ascii_trim_whitespace(tokens.vocabulary))
    encoded = normalized.dictionary_encode()
    is_word = (pc.binary_length(normalized).to_numpy() > 0)[tokens.ids]
    word_counts = np.diff(sizes_to_offsets(is_word)[tokens.offsets])
    bounds = sizes_to_offsets(word_counts + size)
    word_ids = np.full(bounds[-1], -1, np.int32)
    word_ids[concat_ranges(bounds[:-1], word_counts)] = encoded.indices.to_numpy()[
        tokens.ids[is_word]
    ]
    shingle_counts = np.maximum(word_counts - size + 1, 1)
    return (
        encoded.dictionary,
        word_ids,
        concat_ranges(bounds[:-1], shingle_counts),
        sizes_to_offsets(shingle_counts),
    )


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle IDs, with offsets. IDs are dictionary-encoded rather than hashed."""
    _, word_ids, starts, offsets = _build_shingles(texts, size)
    shingles = np.lib.stride_tricks.sliding_window_view(word_ids, size)[starts]
    encoded = from_byte_buffers(
        shingles.view(np.uint8).ravel(), np.arange(len(starts) + 1) * 4 * size
    ).dictionary_encode()
    pairs = distinct(parent_indices(offsets) << 32 | encoded.indices.to_numpy())
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))


def _jaccard(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise Jaccard similarity by multiplying indicator matrices of the shared shingles.

    Only off-diagonal entries are valid.
    """
    sizes = np.diff(offsets)
    _, column, doc_freq = np.unique(
        shingles[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[column] > 1
    row = parent_indices(offsets)[is_shared]
    column = (np.cumsum(doc_freq > 1) - 1)[column[is_shared]]
    intersection = np.zeros((len(sizes), len(sizes)))
    num_columns = np.count_nonzero(doc_freq > 1)
    step = _MATRIX_CELLS // len(sizes)
    for start in range(0, num_columns, step):
        in_block = (column >= start) & (column < start + step)
        matrix = np.zeros((len(sizes), min(step, num_columns - start)), np.float32)
        matrix[row[in_block], column[in_block] - start] = 1
        intersection += matrix @ matrix.T
    return intersection / (sizes[:, None] + sizes - intersection)


def _filter_unresolved_rows(
    rows: np.ndarray, roots: np.ndarray, bounds: np.ndarray, node: np.ndarray
) -> np.ndarray:
    has_multiple_roots = np.minimum.reduceat(roots, bounds[:-1]) != np.maximum.reduceat(
        roots, bounds[:-1]
    )
    return rows[has_multiple_roots[node[rows]]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges (union-find) and return the lowest row index in each row's component."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _min_component_ids(ids: np.ndarray, roots: np.ndarray) -> np.ndarray:
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]
