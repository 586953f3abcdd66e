"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re

import pytest

from tablewatch.llm import jaccard_join
from tablewatch.llm.jaccard_join import (
    LSHForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.samples import sort_rows, documents, make_edge_case_rows, generate_text


def brute_force(rows: list[tuple]) -> list[tuple]:
    tokenized_docs = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) for _, text in rows
    ]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if 9 * len(a & b) >= 4 * (len(a) + len(b))
        }
        for a in shingle_sets
    ]
    results = []
    for (doc_id, _), neighbors in zip(rows, adjacency):
        component, reachable = set(), neighbors
        while reachable != component:
            component, reachable = reachable, set().union(
                *(adjacency[node] for node in reachable)
            )
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        results.append(
            (doc_id, min(ids, default=None), len(neighbors) - 1, len(component))
        )
    return results


def corpus() -> list[tuple]:
    rng, texts = random.Random(3), []
    for cluster_id, size in enumerate([90, 12, 5, 2, 2, 1, 1]):
        for _ in range(size):
            words = generate_text(cluster_id, 150).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(150)] = generate_text(rng.random(), 1)
            texts.append(" ".join(words))
    chain_words = generate_text("chain", 300).split()
    boundary_words = generate_text("edge", 60).split()
    long_text = generate_text("long", 50_000)
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 150, 10)]
    # Sharing 40 of 50 shingles exactly meets the similarity threshold; 39 falls just below it.
    texts += [
        " ".join(boundary_words[:54]),
        " ".join(boundary_words[:44]),
        " ".join(boundary_words[11:54]),
    ]
    texts += [
        "two words",
        " Two\nWORDS ",
        "two words more",
        long_text,
        f"{long_text} and more",
    ]
    return [*zip(rng.sample(range(500), len(texts)), texts), *make_edge_case_rows(1000)]


@pytest.mark.parametrize(
    "forest", [LSHForestConfig(), LSHForestConfig(block_texts=4, seed=1)]
)
def test_link_counts_and_clusters_match_brute_force(spark, configure, forest):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rows = corpus()
    actual = find_near_duplicates(documents(spark, rows), forest=forest).collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(brute_force(rows))
    assert sort_rows(row[:2] for row in actual if row.kept) == sort_rows(
        {(row.class_id, row.class_id) for row in actual}
    )


def test_dense_cluster_skips_pairwise_verification(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("pairs were compared")

    monkeypatch.setattr(jaccard_join, "verify_tiles", fail_if_called)
    docs_df = documents(
        spark, [(i, f"{generate_text('crowd', 100)} {i}") for i in range(3000)]
    )
    assert sort_rows(
        find_near_duplicates(docs_df).groupBy("class_id", "n_links").count().collect()
    ) == [(0, 2999, 3000)]


def test_drop_near_duplicates_keeps_lowest_id_row_per_cluster(spark):
    text = generate_text(1, 100)
    docs_df = documents(
        spark,
        [
            (2, text),
            (2, text),
            (3, f"{text} end"),
            (None, text),
            (4, generate_text(2, 100)),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [2, 4]


def test_prefix_is_shortened_only_until_target_recall_is_met():
    assert [
        LSHForestConfig(target_recall=recall).shortest_prefix(0.8)
        for recall in (0.9, 0.999, 0.9999)
    ] == [8, 7, 6]
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForestConfig(trees=2).shortest_prefix(0.5)
