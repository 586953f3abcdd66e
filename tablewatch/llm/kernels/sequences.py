"""Tokenization, splitting token sequences into pieces, and best-fit vector bin packing within a shard."""

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablewatch.llm.kernels.arrays import (
    from_byte_buffers,
    change_mask,
    tokenize_texts,
    to_byte_buffers,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    to_struct_array,
    iter_text_blocks,
)

_ENCODE_BLOCK_BYTES = 1 << 12


class Encoder:
    """Tokenizer wrapper that deduplicates a batch's words before encoding, when that cannot change the token IDs."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token IDs and per-text offsets for each block of texts, without adding special tokens."""
        if self._token_bytes is None:
            for block in iter_text_blocks(texts, _ENCODE_BLOCK_BYTES):
                ids = [self._ids(text) for text in texts[block].to_pylist()]
                yield np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))
            return
        pretokenized = [
            tokenize_texts(texts[block], _token_starts)
            for block in iter_text_blocks(texts)
        ]
        merged_vocab = pa.concat_arrays(
            [words.vocabulary for words in pretokenized]
        ).dictionary_encode()
        encoded_words = self._encode_words(merged_vocab.dictionary)
        for words, vocab_start in zip(
            pretokenized,
            sizes_to_offsets([len(words.vocabulary) for words in pretokenized]),
        ):
            data, offsets = to_byte_buffers(
                encoded_words.take(
                    merged_vocab.indices.to_numpy()[vocab_start:][words.ids]
                )
            )
            yield data.view("<u4"), offsets[words.offsets] // 4

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, concatenating them wherever the tokenizer is guaranteed to split them again.
        Word boundaries in the output are recovered from the token byte lengths."""
        data, offsets = to_byte_buffers(words)
        boundaries = offsets[1:-1]
        needs_split = ~_token_starts(data)[boundaries] | change_mask(
            boundaries // _ENCODE_BLOCK_BYTES
        )
        runs = from_byte_buffers(
            data, np.r_[0, boundaries[needs_split], len(data)]
        ).view(pa.string())
        ids = np.concatenate(
            [
                self._ids(runs[block].to_pylist())
                for block in iter_text_blocks(runs, _ENCODE_BLOCK_BYTES)
            ]
        )
        return from_byte_buffers(
            ids.view(np.uint8),
            4 * np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets),
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        is_pretokenized = isinstance(text, list)
        [encoding] = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token by ID, or None if ``_token_starts`` does not apply to this tokenizer."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or [config.get(name) for name in ("type", "use_regex", "add_prefix_space")]
        != ["ByteLevel", True, False]
        or not vocabulary.keys() >= set(ByteLevel.alphabet())
        or any(
            re.search("[^!-~]|[.,]", token.content) or token.lstrip or token.rstrip
            for token in added_tokens
        )
    ):
        return None
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int32
    )


def _token_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where a byte-level tokenizer starts a token regardless of context.

    These are whitespace after a visible character, a visible character after a single line break, and a comma or
    period after an ASCII letter.
    """
    visible = data - np.uint8(33) < 94
    after_visible = np.roll(visible, 1) | np.roll(
        data - np.uint8(0xC3) <= 0xDF - 0xC3, 2
    )
    line_break = after_visible & (data == ord("\n"))
    after_letter = np.roll((data | 32) - np.uint8(ord("a")) < 26, 1)
    punctuation = after_letter & ((data == ord(",")) | (data == ord(".")))
    return (
        after_visible & (data == ord(" "))
        | line_break
        | np.roll(line_break, 1) & visible
        | punctuation
    )


def split_token_ids(
    ids: np.ndarray, offsets: np.ndarray, max_tokens: int, eos_id: int
) -> pa.Array:
    """Append ``eos_id`` to each text's IDs and split into pieces of ``max_tokens``; only the first may be shorter."""
    ids = np.insert(ids, offsets[1:], eos_id)
    sizes = np.diff(offsets) + 1
    piece_offsets = sizes_to_offsets(-(-sizes // max_tokens))
    text_idx = parent_indices(piece_offsets)
    piece_idx = np.arange(len(text_idx)) - piece_offsets[text_idx]
    stop = ((sizes - 1) % max_tokens + 1)[text_idx] + piece_idx * max_tokens
    length = np.minimum(stop, max_tokens)
    packed_ids = from_byte_buffers(ids.view(np.uint8), sizes_to_offsets(length) * 4)
    pieces = to_struct_array(
        piece=piece_idx.astype(np.int32),
        start=stop - length,
        length=length,
        ids=packed_ids,
    )
    return to_list_array(text_idx, len(sizes), pieces)


def pack_best_fit(
    lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces into bins in input order and return each piece's bin ID and token offset.

    A piece consumes its tokens, one document slot and an attention cost of its length squared. Among the bins with
    room for all three, it is assigned to the one that minimizes the weighted norm of the remaining capacity fractions.
    """
    scale = weights / capacity.astype(float) ** 2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)[:, :, None]
    min_demand = demands.min(axis=0)[:, 0]
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    # The first ``num_open`` columns are the bins that can still fit a piece.
    remaining = np.empty((3, len(lengths)), np.int64)
    bin_ids = np.empty_like(lengths)
    num_open = num_bins = 0
    for piece_idx, demand in enumerate(demands):
        residual = remaining[:, :num_open] - demand
        feasible = np.flatnonzero(residual.min(axis=0) >= 0)
        if len(feasible):
            chosen = feasible[
                (scale @ np.square(residual[:, feasible], dtype=float)).argmin()
            ]
        else:
            chosen = num_open
            remaining[:, chosen], bin_ids[chosen] = capacity, num_bins
            num_open, num_bins = num_open + 1, num_bins + 1
        bins[piece_idx], offsets[piece_idx] = (
            bin_ids[chosen],
            capacity[0] - remaining[0, chosen],
        )
        remaining[:, chosen] -= demand[:, 0]
        if (remaining[:, chosen] < min_demand).any():
            num_open -= 1
            remaining[:, chosen], bin_ids[chosen] = (
                remaining[:, num_open],
                bin_ids[num_open],
            )
    return bins, offsets
