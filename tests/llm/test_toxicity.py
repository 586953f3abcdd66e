"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewatch.llm.kernels.arrays import is_letter
from tablewatch.llm.kernels.channel import SYMBOLS, ChannelCosts, decode, build_lattice
from tablewatch.llm.toxicity import deobfuscate, score_toxicity, train_toxicity_model
from tests.llm.samples import documents, make_edge_case_rows, generate_text

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "10$3r!": "loser!",
    "L O S E R,": "loser,",
    "s.t.u.p.i.d": "stupid",
    "1 d 1 0 t": "idiot",
    "stuuuuupid": "stupid",
    "w0rthlesssss": "worthless",
    "id-iot": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [
        (
            i,
            f"{generate_text(i, 30)} {'' if i % 5 else rng.choice(INSULTS)} {generate_text(-i, 30)}.",
        )
        for i in range(1, 800)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(1, 800)] + [
        (5, 0),
        (None, 1),
        (1000, 0),
        (1001, None),
        (7777, 1),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows(1000))
    return train_toxicity_model(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        max_examples=700,
    )


@given(st.lists(st.text("1dio0t.s$", min_size=1, max_size=6), min_size=1, max_size=3))
def test_decode_finds_minimum_cost_path(model, words):
    codes = np.array([ord(char) for word in words for char in f"{word}\n"], np.uint32)
    offsets = np.cumsum([0, *(len(word) + 1 for word in words)])
    symbol_table = np.array(
        [code - 96 if 96 < code < 123 else 0 for code in range(129)], np.int32
    )
    candidates, costs = build_lattice(codes, is_letter(codes), ChannelCosts())
    arcs = [
        {code: cost for code, cost in zip(*pair) if np.isfinite(cost)}
        for pair in zip(candidates, costs)
    ]
    decoded = decode(candidates, costs, offsets, symbol_table, model.surprise)

    def compute_path_cost(path, start):
        state = 0
        cost = sum(arcs[start + i][code] for i, code in enumerate(path))
        for symbol in (symbol_table[code] for code in path if code >= 0):
            cost += model.surprise[state * SYMBOLS + symbol]
            state = (state * SYMBOLS + symbol) % SYMBOLS**3 if symbol else 0
        return cost

    for start, stop in itertools.pairwise(offsets):
        min_cost = min(
            compute_path_cost(path, start)
            for path in itertools.product(*arcs[start:stop])
        )
        assert compute_path_cost(decoded[start:stop], start) == pytest.approx(
            min_cost, abs=1e-3
        )


def test_deobfuscate_restores_words_and_preserves_plain_text(spark, model):
    plain_text = f"  {generate_text('plain', 300)}, (in 2015)\t1 2 3!\n"
    expected = (
        {plain_text: plain_text, None: ""}
        | OBFUSCATIONS
        | {f"Then {a} onan": f"then {b} onan" for a, b in OBFUSCATIONS.items()}
    )
    actual = deobfuscate(
        documents(spark, enumerate(expected)), model.surprise
    ).collect()
    assert {row.text: row.restored for row in actual} == expected


def test_obfuscated_insults_score_high_regardless_of_position(spark, model):
    rows = [
        (-i, f"{generate_text(i, 25)} {obfuscated} {generate_text(i, 5)}")
        for i, obfuscated in enumerate(OBFUSCATIONS, 2000)
    ]
    rows += [
        (-1, f"{generate_text('long', 100_000)} 1d10t"),
        (1, generate_text("long", 100_000)),
        (2, "x1" * 50_000),
        *make_edge_case_rows(100),
    ]
    scored_rows = (
        score_toxicity(documents(spark, rows), model)
        .select("doc_id", "toxicity")
        .collect()
    )
    assert len(scored_rows) == len(rows)
    for doc_id, toxicity in scored_rows:
        assert 0.5 < toxicity <= 1 if (doc_id or 0) < 0 else 0 <= toxicity < 0.3


def test_single_class_model_predicts_smoothed_prior(spark):
    docs_df = documents(spark, [(1, "fine"), (2, "idiot")])
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    )
    assert [
        row.toxicity for row in score_toxicity(docs_df, model).collect()
    ] == pytest.approx([0.1 / 2.1] * 2)
