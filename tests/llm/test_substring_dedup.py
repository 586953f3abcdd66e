"""Tests for suffix sorting by prefix-free parsing, and for substring deduplication against a brute-force reference."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewatch.llm import substring_dedup
from tablewatch.llm.kernels.suffixes import SEPARATOR, argsort_suffixes
from tablewatch.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.samples import (
    sort_rows,
    documents,
    sorted_distinct_docs,
    make_edge_case_rows,
    generate_text,
)

PARTS = [
    b"\x00",
    b"a",
    b"ab" * 20,
    SEPARATOR,
    b"\xff" * 9,
    *(generate_text(seed, 8).encode() for seed in range(3)),
]


@given(st.lists(st.sampled_from(PARTS) | st.binary(max_size=30), max_size=25))
def test_suffix_array_matches_naive_sort(parts):
    text = SEPARATOR + b"".join(parts) + SEPARATOR
    starts = np.arange(len(text) - len(SEPARATOR))
    assert argsort_suffixes(np.frombuffer(text, np.uint8), starts).tolist() == sorted(
        starts, key=lambda i: text[i:]
    )


def brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted_distinct_docs(rows):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        span_bounds = np.flatnonzero(np.diff([0, *duplicate_mask, 0])).tolist()
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            list(itertools.batched(span_bounds, 2)),
            retained_bytes,
        )
    return [results[doc_id, text or ""] for doc_id, text in rows]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, 2 << 20), (100, 3000), (13, 20_000)]
)
def test_removed_spans_match_brute_force(spark, length, shard_bytes):
    rng = random.Random(length)
    shared_text = generate_text("shared", 150, "es")

    def sample_substring() -> str:
        start = rng.randrange(400)
        return shared_text[start : start + rng.choice([60, 85, 95, 100, 130, 400])]

    rows = [
        (
            i,
            f"{sample_substring()}{generate_text(i, rng.randrange(20))}{sample_substring()}",
        )
        for i in rng.sample(range(90), 60)
    ]
    boundary_text = generate_text("exact", 40)[:100]
    rows += [
        (-3, boundary_text),
        (-2, boundary_text[:99]),
        (-1, boundary_text),
        (91, boundary_text[:50]),
        (92, boundary_text[50:]),
    ]
    rows += [
        (93, "z" * 101),
        (94, "xy" * 2000),
        (95, "\x00" * 300),
        (96, generate_text("long", 22_000) + generate_text("long", 30)),
    ]
    rows += [
        (-4, rows[0][1]),
        (97, rows[1][1]),
        (98, "xy" * 2000),
        (99, boundary_text[:99]),
        *make_edge_case_rows(100),
    ]
    deduped_rows = remove_duplicate_substrings(
        documents(spark, rows), length, shard_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, length))


def test_exact_duplicate_documents_skip_suffix_sorting(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("passages were sorted")

    monkeypatch.setattr(substring_dedup, "judge_passages", fail_if_called)
    text = generate_text("copied", 100)
    deduped_df = remove_duplicate_substrings(
        documents(spark, [(i, text) for i in [None, *range(500)]])
    )
    assert {
        row.doc_id: bytes(row.kept) for row in deduped_df.collect() if row.kept
    } == {0: text.encode()}
    assert deduped_df.count() == 501
