"""Tests for content-defined chunking and exact document deduplication."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewatch.llm.exact_dedup import (
    chunk_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.samples import sort_rows, documents, make_edge_case_rows, generate_text

LONG_TEXT = generate_text("long", 60_000, "es")
ROWS = [
    *((i, generate_text(i % 7, 200)) for i in range(20)),
    (20, LONG_TEXT),
    (21, LONG_TEXT),
    (22, LONG_TEXT + " "),
    (23, LONG_TEXT.upper()),
    (24, "a" * 50_000),
    (24, "another text under the same id"),
    *make_edge_case_rows(100),
]


def test_chunks_reconstruct_text_and_are_shift_resistant(spark):
    rows = [
        (1, LONG_TEXT),
        (2, "a new beginning " + LONG_TEXT),
        (3, "\x00" * 9000),
        (4, None),
    ]
    chunks = {
        row.doc.doc_id: row.chunks
        for row in chunk_documents(documents(spark, rows), mean_bytes=256).collect()
    }
    for doc_id, text in rows:
        assert b"".join(chunk.content for chunk in chunks[doc_id]).decode() == (
            text or ""
        )
        assert all(0 < len(chunk.content) <= 8 * 256 for chunk in chunks[doc_id])
    assert (
        len(chunks[1]) > 1000
        and len({chunk.id for chunk in chunks[2]} - {chunk.id for chunk in chunks[1]})
        <= 2
    )


@pytest.mark.parametrize("id_bytes", [12, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, id_bytes):
    rows = ROWS + [(1000 + i, f"short {i}") for i in range(300)]
    actual = find_exact_duplicates(documents(spark, rows), id_bytes=id_bytes).collect()
    groups = [
        [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        for _, text in rows
    ]
    max_ids = [
        max(group, key=lambda doc_id: -1 if doc_id is None else doc_id)
        for group in groups
    ]
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        zip((doc_id for doc_id, _ in rows), max_ids, map(len, groups))
    )
    assert Counter(row.text_sha256 for row in actual if row.kept) == Counter(
        {row.text_sha256 for row in actual}
    )
    assert all(row.doc_id == row.keep_id for row in actual if row.kept)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.text or "" for row in deduped_df.collect()) == sorted(
        {text or "" for _, text in ROWS}
    )


def test_heavily_duplicated_row_is_kept_once(spark):
    docs_df = spark.range(25_000).select(
        F.lit(7).alias("doc_id"), F.lit("again").alias("text")
    )
    counts_df = find_exact_duplicates(docs_df).groupBy("kept", "group_size").count()
    assert sort_rows(counts_df.collect()) == [
        (False, 25_000, 24_999),
        (True, 25_000, 1),
    ]
