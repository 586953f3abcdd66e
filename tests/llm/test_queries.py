"""Tests for the built-in corpus queries and the pipeline on realistic, edge-case and empty tables."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewatch.llm import queries, queries_sql
from tablewatch.queries.inputs import load
from tests.llm.samples import sort_rows, documents, make_edge_case_rows, generate_text

ALL = [
    queries.deduplicate_lines,
    queries.apply_quality_rules,
    queries.mix_sources,
    queries.deduplicate_passages,
    queries.archive_pages,
    queries.deduplicate_documents,
    queries.detect_toxicity,
    queries.join_similar_documents,
    queries.pack_documents,
    queries.detect_languages,
    corpus_pipeline.run,
]
REFERENCE_SQL = {
    queries.deduplicate_documents: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.apply_quality_rules: queries_sql.BASE_QUALITY_COUNTS,
    queries.mix_sources: queries_sql.SOURCE_SIZES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_results_match_reference_sql(spark, sample_dir, query):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(REFERENCE_SQL[query])
    assert sort_rows(
        query(spark, sample_dir).select(*expected.columns).collect()
    ) == sort_rows(expected.fetchall())


@pytest.mark.parametrize("query", ALL)
def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_dir, name)).empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.detect_languages(spark, sample_dir).join(
        load(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.97
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_sample_dir):
    predictions_df = queries.detect_toxicity(spark, large_sample_dir).join(
        load(spark, large_sample_dir, "labels"), "doc_id"
    )
    agg_exprs = [
        F.sum(F.col("toxic") * F.col("predicted")),
        F.sum("toxic"),
        F.sum("predicted"),
    ]
    true_positives, actual_positives, predicted_positives = (
        predictions_df.filter("held_out").agg(*agg_exprs).first()
    )
    assert (
        true_positives / actual_positives > 0.85
        and true_positives / predicted_positives > 0.95
    )


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    rows = [
        (i, generate_text(i, 80, lang), lang, "ab"[i // 8])
        for i, lang in enumerate(["en", "de"] * 8)
    ]
    rows += [
        (20, rows[0][1], "en", "a"),
        (21, f"{rows[1][1]} schein", None, "b"),
        (22, "日本語", None, "b"),
    ]
    rows += [row for row in make_edge_case_rows(100) if row[0] != 104]
    docs_df = documents(spark, rows).drop("tags")
    input_columns, ids_by_stage = [], {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns.append(docs_df.columns)
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = sorted(
            -1 if row.doc_id is None else row.doc_id for row in docs_df.collect()
        )
    assert input_columns == [input_columns[0]] * 5
    assert ids_by_stage["language_id"] == [-1, *range(16), 20, 21, 105, 105, 105]
    assert ids_by_stage["exact_dedup"] == [-1, *range(1, 16), 20, 21, 105]
    assert ids_by_stage["jaccard_join"] == [-1, *range(1, 16), 20, 105]
    # The 1,360-word budget allocates 850 to "a" and 340 to "b" (80-word documents), and 170 to the null source (40-word documents).
    assert len(ids_by_stage["source_mixing"]) == 11 + 4 + 4 and {
        *range(1, 8),
        20,
    } < set(ids_by_stage["source_mixing"])
    assert ids_by_stage["best_fit_packing"] == ids_by_stage["source_mixing"]
