"""Tests for sequence packing: token ID round trips, capacity limits and sequence counts."""

import math
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewatch.llm.kernels.sequences import Encoder, pack_best_fit
from tablewatch.llm.packing import (
    DEFAULT_TOKENIZER,
    Resources,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.samples import sort_rows, documents, make_edge_case_rows, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x1f",
    "it",
    "'s",
    "'",
    "12",
    "é",
    "😀",
    ".",
    "<|endoftext|>",
]


def read_tokenizer_definition(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        part.tolist()
        for ids, offsets in encoder.encode(pa.array(texts))
        for part in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packing_preserves_tokens_and_splits_only_oversized_documents(spark):
    rows = [(i, generate_text(i, 7 * i)) for i in range(60)] + [
        (70, " a" * 2047),
        (71, " a" * 2048),
        (72, generate_text(0, 30_000)),
    ]
    rows += make_edge_case_rows(100)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(DEFAULT_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -2048))):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    max(stop - 2048, 0),
                    ids[max(stop - 2048, 0) : stop],
                )
            )
    packed_df = pack_pieces(tokenize_and_split(documents(spark, rows)))
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length])
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert max(map(len, sequences.values())) == 2048
    assert len(sequences) <= math.ceil(sum(len(ids) for *_, ids in expected) / 2048) + 1


def test_sharded_packing_respects_capacity_regardless_of_partitioning(spark):
    rng = random.Random(5)
    pieces_df = spark.createDataFrame(
        [(rng.choice([1, 2, 5, 20, 33, 60]),) for _ in range(900)], "length long"
    )
    capacity = Resources(tokens=100, documents=6, attention=4100)
    packed_rows = pack_pieces(pieces_df, capacity, shard_pieces=200).collect()
    usage_by_sequence = defaultdict(lambda: np.zeros(3))
    for row in packed_rows:
        usage_by_sequence[row.sequence_id] += row.length, 1, row.length**2
    max_usage = np.max(list(usage_by_sequence.values()), axis=0)
    assert (
        len(packed_rows) == 900
        and (max_usage <= capacity).all()
        and (max_usage > 0.9 * np.array(capacity)).all()
    )
    assert sort_rows(
        pack_pieces(pieces_df.repartition(5), capacity, shard_pieces=200).collect()
    ) == sort_rows(packed_rows)
    with pytest.raises(ValueError, match="between 1 and 50 tokens"):
        pack_pieces(pieces_df, capacity._replace(attention=2500))


@pytest.mark.parametrize(("weights", "last_bin"), [((1, 0, 0), 1), ((0, 0, 1), 0)])
def test_best_fit_selects_bin_by_weighted_residual_capacity(weights, last_bin):
    # Before the last piece, bin 0 has 30 tokens and 5,100 attention left; bin 1 has 20 and 6,800.
    bins, _ = pack_best_fit(
        np.array([70, 40, 40, 10]), np.array([100, 9, 10_000]), np.array(weights)
    )
    assert bins.tolist() == [0, 1, 1, last_bin]
