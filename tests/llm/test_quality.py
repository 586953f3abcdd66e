"""Tests for the quality rules: count metrics against a brute-force reference, and one failing text per rule."""

import random
import re
from collections import Counter

import pytest

from tablewatch.llm.quality import COUNT_METRICS, QualityRule, evaluate_quality
from tests.llm.samples import (
    sort_rows,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)


def brute_force(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *metrics,
        num_repeated_words,
        len(words) < 20 or 100 * num_repeated_words > 30 * len(words),
    )


def test_count_metrics_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices(["a ", "b ", "a\n", "<é>\t"], [9, 4, 2, 1], k=3 * i)))
        for i in range(60)
    ]
    repeated_text = generate_text("twice", 15)
    rows += [
        (70 + i, f"{repeated_text} {generate_text(i, 69 + i)} {repeated_text}")
        for i in (0, 1)
    ]
    rows += [
        (80, f"{generate_text('long', 100_000)} {generate_text('long', 500)}"),
        *make_edge_case_rows(100),
    ]
    quality_df = evaluate_quality(documents(spark, rows)).select("doc_id", "quality.*")
    actual = quality_df.select("doc_id", *COUNT_METRICS, "base_failed").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force(text or "")) for doc_id, text in rows
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    lines = [f"the {generate_text(i, 9)}" for i in range(8)]
    valid_text = "\n".join(lines)
    texts_by_rule = {
        None: valid_text,
        "n_words": lines[0],
        "repeat_word_ratio": f"{valid_text} {valid_text.replace('\n', ' ')}",
        "mean_word_length": f"{valid_text} {'x' * 900}",
        "symbol_ratio": valid_text.replace(" ", " # ", 20),
        "stop_word_ratio": generate_text("plain", 80),
        "echo_word_ratio": " ".join(f"{word} {word}" for word in valid_text.split()),
        "upper_case_ratio": valid_text.upper(),
        "non_letter_ratio": " ".join(
            f"the {number}" for number in range(10**6, 10**6 + 40)
        ),
        "dup_line_ratio": valid_text + "\na\nb\na\na\nb\nb\na\na\na\nb\nb\nb\na\nb",
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}… " for line in lines),
    }
    actual = (
        evaluate_quality(documents(spark, enumerate(texts_by_rule.values())))
        .orderBy("doc_id")
        .select("quality.*")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in actual] == [
        ([name] if name else [], not name) for name in texts_by_rule
    ]


def test_custom_rules_compile_to_a_projection(spark):
    docs_df = spark.createDataFrame([("a b c",), ("a",), (None,)], "text string")
    quality_df = evaluate_quality(
        docs_df, [QualityRule("n_words", least=1, most=2)], base_rules=[]
    )
    assert [row.quality.kept for row in quality_df.collect()] == [False, True, False]
    assert not re.search("Exchange|Python|Generate", get_physical_plan(quality_df))
    with pytest.raises(ValueError, match="unknown measures: beauty"):
        evaluate_quality(docs_df, [QualityRule("beauty", least=1)])
