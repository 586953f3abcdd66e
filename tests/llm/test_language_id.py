"""Tests for language identification: Viterbi decoding, mixed-language spans, scripts and edge cases."""

import itertools

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewatch.llm.kernels.languages import viterbi
from tablewatch.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.samples import SYLLABLES, documents, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 3000 if lang == "en" else 1000, lang), lang)
        for i, lang in enumerate(SYLLABLES)
    ]
    return train_language_model(
        documents(spark, [*rows, (9, None, "de"), *make_edge_case_rows(100)])
    )


@given(
    st.lists(st.lists(st.integers(0, 7), max_size=6), min_size=1, max_size=4),
    st.integers(0, 9),
    st.integers(0, 6),
)
def test_viterbi_finds_highest_scoring_path(texts, seed, penalty):
    scores = np.random.default_rng(seed).integers(-6, 1, (8, 3)).astype(np.float32)
    offsets = np.cumsum([0, *map(len, texts)])
    paths = viterbi(scores, np.array(sum(texts, []), int), offsets, penalty)

    def score_path(words, path):
        return sum(
            scores[step] for step in zip(words, path)
        ) - penalty * np.count_nonzero(np.diff(path))

    for words, path in zip(texts, np.split(paths, offsets[1:-1])):
        assert score_path(words, path) == max(
            score_path(words, p) for p in itertools.product(range(3), repeat=len(words))
        )


def test_spans_split_by_language_and_ignore_isolated_same_script_word(spark, model):
    segments = {
        "de": f" 😀 {generate_text(7, 30, 'de')} {generate_text(7, 1, 'es')} {generate_text(8, 30, 'de')} 42\n",
        "ru": f"{generate_text(7, 1, 'ru')} ",
        "es": f"{generate_text(7, 12, 'es')}.",
    }
    (row,) = identify_languages(
        documents(spark, [(1, "".join(segments.values()))]), model
    ).collect()
    assert [
        (span.lang, row.text[span.start : span.stop]) for span in row.language.spans
    ] == list(segments.items())
    expected_score = sum(map(str.isalpha, segments["de"])) / sum(
        map(str.isalpha, row.text)
    )
    assert (row.language.lang, row.language.score) == (
        "de",
        pytest.approx(expected_score),
    )


def test_handles_edge_case_texts(spark, model):
    mixed_text = f"{generate_text(1, 20_000, 'de')} {generate_text(1, 40_000, 'es')}"
    docs_df = documents(
        spark, [(1, "日本語 です"), (2, mixed_text), *make_edge_case_rows(100)]
    )
    predictions = {
        row.doc_id: row.language for row in identify_languages(docs_df, model).collect()
    }
    assert [tuple(predictions[doc_id]) for doc_id in range(100, 104)] == [
        ("und", 0, [])
    ] * 4
    assert (predictions[1].lang, predictions[1].score, predictions[2].lang) == (
        "en",
        0.25,
        "es",
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        row.doc_id or 0 for row in filtered_df.collect() if row.doc_id != 104
    ) == [0, 2, 105, 105, 105]


def test_model_trained_without_labels_rejects_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "words"), (2, "123")])
    assert [
        row.doc_id
        for row in filter_by_language_score(
            docs_df, train_language_model(docs_df)
        ).collect()
    ] == [1]


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(
            documents(spark, [(i, "word", str(i)) for i in range(3)]), max_languages=2
        )
