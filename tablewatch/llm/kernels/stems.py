"""Word and word-prefix features, represented as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewatch.llm.kernels.arrays import (
    to_code_points,
    tokenize_texts,
    distinct,
    is_letter,
    mix64,
    parent_indices,
    concat_ranges,
)

_STEM_LENGTHS = range(4, 10)


def extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (text index, feature index) pairs, ordered by text, and the sorted feature vocabulary.

    A feature is the hash of a run of letters or of its prefix of four to nine letters. If a sorted ``vocabulary`` is
    given, out-of-vocabulary features are skipped.
    """
    tokens = tokenize_texts(texts)
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(tokens.vocabulary, "", " ")
    )
    letter_mask = is_letter(code_points)
    starts = np.flatnonzero(letter_mask & ~np.roll(letter_mask, 1))
    stops = np.flatnonzero(~letter_mask & np.roll(letter_mask, 1))
    sizes = stops - starts

    # Sum the hashes of (position, letter) pairs so that any prefix hash is a difference of two cumulative sums.
    positions = concat_ranges(np.zeros_like(starts), sizes).astype(np.uint64)
    hash_sums = np.append(
        np.uint64(0),
        np.cumsum(mix64(mix64(positions << np.uint64(32) | code_points[letter_mask]))),
    )
    word_starts = np.cumsum(sizes) - sizes
    lengths = np.stack(
        [*(np.minimum(sizes, stem_length) for stem_length in _STEM_LENGTHS), sizes],
        axis=1,
    )
    hashes = (
        hash_sums[word_starts[:, None] + lengths] - hash_sums[word_starts, None]
    ).view(np.int64)
    hashes[:, -1] += 1
    is_valid = sizes[:, None] >= [*_STEM_LENGTHS, 1]
    token_ids = np.repeat(
        np.searchsorted(offsets, starts, "right") - 1, is_valid.sum(axis=1)
    )
    hashes = hashes[is_valid]

    vocabulary = distinct(hashes) if vocabulary is None else vocabulary
    feature_idx = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    token_ids = token_ids[feature_idx >= 0]
    feature_idx = feature_idx[feature_idx >= 0]
    bounds = np.searchsorted(token_ids, np.arange(len(tokens.vocabulary) + 1))
    counts = np.diff(bounds)
    text_token_pairs = distinct(
        (parent_indices(tokens.offsets) << 32 | tokens.ids)[counts[tokens.ids] > 0]
    )
    text_idx = text_token_pairs >> 32
    token_ids = text_token_pairs & 0xFFFFFFFF
    pairs = distinct(
        np.repeat(text_idx, counts[token_ids]) << 32
        | feature_idx[concat_ranges(bounds[token_ids], counts[token_ids])]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, vocabulary


def brevity(texts: pa.Array) -> np.ndarray:
    """Return an inverse-square-root length normalization factor, rounded to 0.1 and about 1 at 4,000 characters."""
    return np.sqrt(4000 / (pc.utf8_length(texts).to_numpy() + 200.0)).round(1)
