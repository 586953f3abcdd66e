"""Tests for source mixing: per-source targets, epoch counts, quality-weighted sampling and determinism."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewatch.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from tests.llm.samples import sort_rows, documents, make_edge_case_rows, generate_text


def make_source_rows(counts_by_source: dict) -> list[tuple]:
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return [(i, generate_text(i, 10), None, source) for i, source in enumerate(sources)]


def test_excess_budget_is_redistributed_until_no_target_exceeds_its_cap(
    spark, either_route
):
    # With a 2,000-word budget and weights 5, 2, 1, 5, capping "B" at 30 raises "a" from 308 to 493, above its cap of 360.
    docs_df = documents(spark, make_source_rows({"B": 1, "a": 12, "é": 100, None: 87}))
    by_source = defaultdict(list)
    for row in plan_mix(docs_df, cyclic_weights([5, 2, 1])).collect():
        by_source[row.source].append(row)
    targets = {source: rows[0].target for source, rows in by_source.items()}
    assert targets == pytest.approx(
        {"B": 30, "a": 360, "é": 1610 / 6, None: 1610 * 5 / 6}
    )
    epochs = {
        source: Counter(row.epochs for row in rows)
        for source, rows in by_source.items()
    }
    assert epochs == {
        "B": {3: 1},
        "a": {3: 12},
        "é": {1: 27, 0: 73},
        None: {2: 47, 1: 40},
    }


def test_sampling_is_quality_weighted_and_deterministic(spark, configure):
    docs_df = documents(spark, make_source_rows({"web": 4000}))

    def sample_doc_ids(seed: int) -> list[tuple]:
        plan_df = plan_mix(
            docs_df,
            named_weights({"web": 1}),
            1 + 3 * (F.col("doc_id") % 2),
            budget_share=0.1,
            seed=seed,
        )
        return sort_rows(plan_df.filter("epochs = 1").select("doc_id").collect())

    first_sample = sample_doc_ids(seed=0)
    # Solving (1 - q) + (1 - q ** 4) = 0.2 predicts that 316 of the 400 samples come from the higher-quality half.
    assert (
        len(first_sample) == 400
        and 290 < sum(doc_id % 2 for (doc_id,) in first_sample) < 342
    )
    configure("spark.sql.shuffle.partitions", 3)
    assert sample_doc_ids(seed=0) == first_sample != sample_doc_ids(seed=1)


def test_apply_mix_matches_planned_counts_for_edge_case_rows(spark):
    rows = [
        *make_source_rows({"a": 9, "unwanted": 9}),
        *make_edge_case_rows(100),
        *[(0, generate_text(0, 10), None, "b")] * 30,
    ]
    docs_df = documents(spark, rows)
    plan_df = plan_mix(
        docs_df, named_weights({"a": 1, "b": 1, None: 1}), quality=F.lit(None)
    )
    planned_counts = Counter(
        (row.doc_id, row.source) for row in plan_df.collect() for _ in range(row.epochs)
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert plan_df.count() == len(rows) and mixed_df.columns == docs_df.columns
    assert (
        Counter((row.doc_id, row.source) for row in mixed_df.collect())
        == planned_counts
    )
    assert 0 < planned_counts[0, "b"] < 30 and not any(
        source == "unwanted" for _, source in planned_counts
    )
