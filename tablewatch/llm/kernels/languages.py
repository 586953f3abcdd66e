"""Character n-gram and script features, and batched Viterbi decoding for language identification."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewatch.llm.kernels.arrays import (
    change_mask,
    to_code_points,
    tokenize_texts,
    is_letter,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    to_struct_array,
)

# First code point of each major script's Unicode range. Each range ends where the next begins.
_SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: "Other",
    0x20000: "Han",
}
SCRIPTS = list(dict.fromkeys(_SCRIPT_RANGES.values()))

_SLOT_BITS = 18
NUM_SLOTS = 1 << _SLOT_BITS
UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_MAX_WORD_EVIDENCE = 6.0
_EXCLUSION_PENALTY = 1e4


class LanguageModel(NamedTuple):
    """N-gram slot log-probabilities and script usage per language, ordered by descending language frequency."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


class _WordFeatures(NamedTuple):
    """Features of space-padded words: n-gram slots per position (0 for none), and each word's offset, letter count
    and script."""

    slots: list[np.ndarray]
    offsets: np.ndarray
    letters: np.ndarray
    script: np.ndarray


def count_features(texts: pa.Array) -> np.ndarray:
    """Return the count for each n-gram slot, followed by the letter count for each script."""
    words = tokenize_texts(texts)
    features = _extract_word_features(words.vocabulary)
    frequency = np.bincount(words.ids, minlength=len(words.vocabulary))
    weights = np.repeat(frequency, np.diff(features.offsets)).astype(float)
    ngram_counts = sum(
        np.bincount(slots, weights, NUM_SLOTS) for slots in features.slots
    )
    ngram_counts[0] = 0
    return np.append(
        ngram_counts,
        np.bincount(features.script, frequency * features.letters, len(SCRIPTS)),
    ).astype(np.int64)


def label_texts(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    """Return each text's primary ``lang``, its confidence ``score``, and language ``spans`` as code point offsets."""
    words = tokenize_texts(texts)
    features = _extract_word_features(words.vocabulary)
    word_idx = np.flatnonzero(features.letters[words.ids] > 0)
    ids = words.ids[word_idx]
    text_idx = parent_indices(words.offsets)[word_idx]
    scores = _word_scores(features, model)
    path = viterbi(
        scores,
        ids,
        np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        switch_penalty,
    )

    num_langs = len(model.languages)
    letter_counts = np.bincount(
        text_idx * num_langs + path, features.letters[ids], len(texts) * num_langs
    ).reshape(-1, num_langs)
    primary_lang = letter_counts.argmax(axis=1)
    is_primary = path == primary_lang[text_idx]
    primary_text_idx = text_idx[is_primary]
    primary_ids = ids[is_primary]
    logits = np.stack(
        [
            np.bincount(primary_text_idx, column[primary_ids], len(texts))
            for column in scores.T
        ],
        axis=1,
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(texts)), primary_lang] / odds.sum(axis=1)

    char_offsets = sizes_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    )
    text_bounds = char_offsets[words.offsets]
    run_starts = np.flatnonzero(change_mask(text_idx, path))
    span_text_idx = text_idx[run_starts]
    is_first_span = change_mask(text_idx[run_starts])
    start = np.where(
        is_first_span,
        0,
        char_offsets[word_idx[run_starts]] - text_bounds[span_text_idx],
    )
    stop = np.where(
        np.roll(is_first_span, -1),
        np.diff(text_bounds)[span_text_idx],
        np.roll(start, -1),
    )
    names = pa.array([*model.languages, UNDETERMINED])
    return to_struct_array(
        lang=names.take(np.where(letter_counts.any(axis=1), primary_lang, num_langs)),
        score=confidence
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        spans=to_list_array(
            span_text_idx,
            len(texts),
            to_struct_array(start=start, stop=stop, lang=names.take(path[run_starts])),
        ),
    )


def viterbi(
    scores: np.ndarray, ids: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels that maximize each text's sum of ``scores[id, label]`` minus a penalty per label switch.

    Texts are sorted by length and decoded as a batch, one word position per step.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    text_starts = offsets[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()
    best_scores = np.zeros((len(lengths), scores.shape[1]))
    backpointers = np.empty(len(ids), np.int32)
    switched = np.empty((len(ids), scores.shape[1]), bool)
    rows = np.arange(len(lengths))
    for step, num_active in enumerate(active_counts):
        positions = text_starts[:num_active] + step
        active_scores = best_scores[:num_active]
        backpointers[positions] = best_labels = active_scores.argmax(axis=1)
        switch_scores = (
            active_scores[rows[:num_active], best_labels, None] - switch_penalty
        )
        switched[positions] = active_scores < switch_scores
        np.maximum(active_scores, switch_scores, out=active_scores)
        active_scores += scores.take(ids[positions], axis=0)

    path = np.empty(len(ids), np.int32)
    labels = best_scores.argmax(axis=1)
    for step, num_active in reversed(list(enumerate(active_counts))):
        positions = text_starts[:num_active] + step
        active_labels = labels[:num_active]
        path[positions] = active_labels
        np.copyto(
            active_labels,
            backpointers[positions],
            where=switched[positions, active_labels],
        )
    return path


def _word_scores(features: _WordFeatures, model: LanguageModel) -> np.ndarray:
    """Compute each word's log-likelihood per language, relative to its best candidate.

    Candidates are the languages that use the word's script; a word in an unknown script scores 0 for every language.
    Candidate scores are clipped so that a single name or typo cannot force a language switch.
    """
    scores = np.empty((len(features.letters), len(model.languages)), np.float32)
    for lang_idx, log_probs in enumerate(model.log_probabilities):
        position_scores = sum(log_probs.take(slots) for slots in features.slots)
        scores[:, lang_idx] = (
            np.add.reduceat(position_scores, features.offsets[:-1]) / _MAX_NGRAM_LENGTH
        )
    is_candidate = model.uses_script.T[features.script]
    max_scores = scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
    scores = np.where(
        is_candidate,
        np.maximum(scores - max_scores, -_MAX_WORD_EVIDENCE),
        -_EXCLUSION_PENALTY,
    )
    scores[~is_candidate.any(axis=1)] = 0
    return scores


def _extract_word_features(words: pa.Array) -> _WordFeatures:
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
    )
    letter_mask = is_letter(code_points)
    symbols = code_points * letter_mask
    slots = []
    hashes = np.zeros(len(code_points), np.uint32)
    interior_mask = np.ones(len(code_points), bool)
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes + np.roll(symbols, 1 - size) + np.uint32(size)) * np.uint32(
            0x9E3779B1
        )
        if size > 2:
            interior_mask &= np.roll(letter_mask, 2 - size)
        is_valid = (
            interior_mask if size > 2 else letter_mask | np.roll(letter_mask, 1 - size)
        )
        slots.append(
            ((hashes >> np.uint32(32 - _SLOT_BITS)) * is_valid).astype(np.int32)
        )

    letter_offsets = sizes_to_offsets(letter_mask)[offsets]
    first_letter = np.append(code_points[letter_mask], 0)[letter_offsets[:-1]]
    script_ids = np.array([SCRIPTS.index(name) for name in _SCRIPT_RANGES.values()])
    script = script_ids[
        np.searchsorted(list(_SCRIPT_RANGES), first_letter, "right") - 1
    ]
    return _WordFeatures(slots, offsets, np.diff(letter_offsets), script)
