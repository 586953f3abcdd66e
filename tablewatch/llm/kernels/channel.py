"""Noisy-channel decoding of leetspeak, inserted separators and repeated characters with a character n-gram model."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewatch.llm.kernels.arrays import (
    from_byte_buffers,
    change_mask,
    to_code_points,
    tokenize_texts,
    to_byte_buffers,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    word_starts,
)

# The model alphabet has 32 symbols: 0 for non-letters, a to z with accents stripped, and five buckets for other letters.
SYMBOLS, ORDER = 32, 4

# Maps digits and punctuation to the letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
}
# Separators that may be inserted between the letters of a word.
SEPARATOR_CHARS = " .-_*~"

_MAX_LATTICE_LENGTH = 64
_DROPPED = -1


class ChannelCosts(NamedTuple):
    """Per-character edit costs, in nats. Keeping a letter or ordinary punctuation has zero cost."""

    look_alike_as_letter: float = 1.5
    look_alike_as_itself: float = 6.0
    dropped_spacer: float = 1.0
    dropped_double: float = 9.0
    dropped_stretch: float = 0.5


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count how often each symbol follows each three-symbol context. Contexts do not cross word boundaries."""
    words = tokenize_texts(texts)
    codes, offsets = to_code_points(_normalize_words(words.vocabulary))
    symbols = _symbol_table(codes)[codes]
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, ORDER):
        lagged = np.roll(symbols, lag)
        in_word &= lagged > 0
        ngrams += lagged * in_word * SYMBOLS**lag
    word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
    counts = np.bincount(
        ngrams, np.repeat(word_counts, np.diff(offsets)), SYMBOLS**ORDER
    ).astype(np.int64)
    counts[0] = 0
    return counts


def deobfuscate_texts(
    texts: pa.Array, neg_log_probs: np.ndarray, channel: ChannelCosts
) -> pa.Array:
    """Lowercase the texts and replace each word with its lowest-cost decoding. Each distinct word is decoded once."""
    # Append newlines so that adjacent texts cannot affect how a text's first and last words are segmented.
    words = tokenize_texts(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n\n"),
        _segment_starts,
    )
    codes, offsets = to_code_points(_normalize_words(words.vocabulary))
    table = _symbol_table(codes)
    word_idx = parent_indices(offsets)

    def any_per_word(mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_idx[mask], minlength=len(words.vocabulary)) > 0

    is_letter = table[codes] > 0
    is_homoglyph, is_separator, is_repeat = _ambiguity_masks(codes, is_letter)
    ambiguous_words = np.flatnonzero(
        any_per_word(is_letter) & any_per_word(is_homoglyph | is_separator | is_repeat)
    )
    sizes = np.diff(offsets)[ambiguous_words]
    pos = concat_ranges(offsets[ambiguous_words], sizes)
    lattice_starts = np.flatnonzero(
        (pos - offsets[word_idx[pos]]) % _MAX_LATTICE_LENGTH == 0
    )
    decoded = codes.astype(np.int32)
    decoded[pos] = decode(
        *build_lattice(codes[pos], is_letter[pos], channel),
        np.append(lattice_starts, len(pos)),
        table,
        neg_log_probs
    )

    decoded[offsets[1:] - 1] = _DROPPED
    keep_mask = decoded != _DROPPED
    utf8_widths = keep_mask * (
        1 + (decoded > 0x7F).astype(np.int8) + (decoded > 0x7FF) + (decoded > 0xFFFF)
    )
    utf8_bytes = decoded[keep_mask].astype("<u4").tobytes().decode("utf-32-le").encode()
    decoded_words = from_byte_buffers(
        np.frombuffer(utf8_bytes, np.uint8), sizes_to_offsets(utf8_widths)[offsets]
    )
    data, bounds = to_byte_buffers(decoded_words.take(words.ids))
    return pc.binary_slice(from_byte_buffers(data, bounds[words.offsets]), 0, -2).view(
        pa.string()
    )


def build_lattice(
    codes: np.ndarray, is_letter: np.ndarray, channel: ChannelCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character (keep, delete, two substitutions) and their costs, infinite if invalid."""
    is_homoglyph, is_separator, is_repeat = _ambiguity_masks(codes, is_letter)
    candidates = np.zeros((len(codes), 4), np.int32)
    costs = np.full((len(codes), 4), np.inf, np.float32)
    candidates[:, 0], candidates[:, 1] = codes, _DROPPED
    is_letter_like = is_letter | is_homoglyph
    is_exclamation = (codes == ord("!")) & ~np.roll(
        is_letter_like & (codes != ord("!")), -1
    )
    is_open_paren = (codes == ord("(")) & ~np.roll(is_letter_like, 1)
    costs[:, 0] = channel.look_alike_as_itself * (
        is_homoglyph & ~is_exclamation & ~is_open_paren & ~is_repeat
    )
    costs[is_separator, 1] = channel.dropped_spacer
    costs[is_repeat, 1] = channel.dropped_double
    costs[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)), 1] = (
        channel.dropped_stretch
    )
    homoglyph_pos = np.flatnonzero(is_homoglyph)
    for glyph, letters in HOMOGLYPHS.items():
        matches = homoglyph_pos[codes[homoglyph_pos] == ord(glyph)]
        for arc, letter in enumerate(letters, start=2):
            candidates[matches, arc] = ord(letter)
            costs[matches, arc] = (
                channel.look_alike_as_letter
                + channel.look_alike_as_itself * is_exclamation[matches]
            )
    return candidates, costs


def decode(
    candidates: np.ndarray,
    costs: np.ndarray,
    offsets: np.ndarray,
    table: np.ndarray,
    neg_log_probs: np.ndarray,
) -> np.ndarray:
    """Run batched Viterbi decoding and return each character's candidate on the lowest-cost path through its lattice.

    A path's state is its n-gram context. After each character, only the lowest-cost path per lattice and state is kept.
    """
    lattice_idx = np.arange(len(offsets) - 1)
    state = np.zeros(len(lattice_idx), np.int32)
    path_cost = np.zeros(len(lattice_idx), np.float32)
    backpointers = lattice_idx
    trellis = []
    while len(lattice_idx):
        pos = offsets[lattice_idx] + len(trellis)
        path, arc = np.nonzero(np.isfinite(costs[pos]))
        lattice_idx = lattice_idx[path]
        pos = pos[path]
        state = state[path]
        candidate = candidates[pos, arc]
        ngram = state * SYMBOLS + table[candidate]
        path_cost = (
            path_cost[path]
            + costs[pos, arc]
            + neg_log_probs[ngram] * (candidate != _DROPPED)
        )
        is_final = pos + 1 == offsets[lattice_idx + 1]
        state = (
            np.where(
                candidate == _DROPPED,
                state,
                ngram % SYMBOLS ** (ORDER - 1) * (table[candidate] > 0),
            )
            * ~is_final
        )

        state_keys = lattice_idx * SYMBOLS**ORDER + state
        order = np.argsort(state_keys, kind="stable")
        is_group_start = change_mask(state_keys[order])
        min_costs = np.minimum.reduceat(
            path_cost[order], np.flatnonzero(is_group_start)
        )
        best = order[path_cost[order] == min_costs[np.cumsum(is_group_start) - 1]]
        best = best[change_mask(state_keys[best])]
        trellis.append(
            (
                pos[best],
                candidate[best],
                backpointers[path[best]],
                np.flatnonzero(is_final[best]),
            )
        )
        backpointers = np.flatnonzero(~is_final[best])
        lattice_idx = lattice_idx[best[backpointers]]
        state = state[best[backpointers]]
        path_cost = path_cost[best[backpointers]]

    decoded = np.empty(len(candidates), np.int32)
    selected = np.zeros(0, np.int64)
    for pos, candidate, backpointers, final_paths in reversed(trellis):
        selected = np.append(selected, final_paths)
        decoded[pos[selected]] = candidate[selected]
        selected = backpointers[selected]
    return decoded


def _ambiguity_masks(
    codes: np.ndarray, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of possible homoglyphs, separators inside a word, and repeated characters."""
    is_homoglyph = np.isin(codes, list(map(ord, HOMOGLYPHS)))
    is_letter_like = is_letter | is_homoglyph
    is_separator = (
        np.isin(codes, list(map(ord, SEPARATOR_CHARS)))
        & np.roll(is_letter_like, 1)
        & np.roll(is_letter_like, -1)
    )
    return is_homoglyph, is_separator, is_letter_like & (codes == np.roll(codes, 1))


def _segment_starts(data: np.ndarray) -> np.ndarray:
    """Mark word starts, except within runs of three or more isolated characters, which may be one spaced-out word."""
    is_start = word_starts(data)
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(3, np.uint8)])
    starts = np.flatnonzero(is_start) + 3
    is_word_byte = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
    # Check whether the characters on both sides of a single space are isolated. Each may be one or two bytes long.
    width = 1 + (padded[starts] > 127)
    before = padded[starts - 3 - (padded[starts - 2] > 127)]
    after = padded[starts + width]
    is_isolated = (
        (padded[starts - 1] == 32)
        & (padded[starts - 2] > 32)
        & ~is_word_byte[before]
        & ~is_word_byte[after]
    )
    in_run = (np.diff(starts) == width[:-1] + 1) & is_isolated[:-1] & is_isolated[1:]
    is_start[starts[1:][in_run] - 3] = is_start[starts[:-1][in_run] - 3] = False
    return is_start


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and append an end-of-word marker, so that the model also scores word endings."""
    return pc.binary_join_element_wise(pc.utf8_lower(words), "", "\n")


def _symbol_table(codes: np.ndarray) -> np.ndarray:
    """Build a lookup table from code point to model symbol, covering ASCII and every code point in ``codes``."""
    table = np.zeros(max(int(codes.max(initial=0)), 127) + 2, np.int32)
    for code in {
        *range(128),
        *np.flatnonzero(np.bincount(codes[codes > 127])).tolist(),
    }:
        if chr(code).isalpha():
            base = unicodedata.normalize("NFKD", chr(code))[0].lower()
            table[code] = (
                ord(base) - ord("a") + 1 if "a" <= base <= "z" else 27 + code % 5
            )
    return table
