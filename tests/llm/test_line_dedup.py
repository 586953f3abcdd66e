"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from tablewatch.llm.line_dedup import remove_duplicate_lines
from tests.llm.samples import (
    sort_rows,
    documents,
    sorted_distinct_docs,
    make_edge_case_rows,
    generate_text,
)


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits:
        return False
    distances = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        diagonal, distances[0] = distances[0], i
        for j, char_b in enumerate(b, 1):
            diagonal, distances[j] = distances[j], min(
                distances[j] + 1, distances[j - 1] + 1, diagonal + (char_a != char_b)
            )
    return distances[-1] <= max_edits


def brute_force(rows: list[tuple], max_edits: int) -> list[tuple]:
    seen, removed_by_doc = set(), {}
    for doc in sorted_distinct_docs(rows):
        removed_by_doc[doc] = []
        for line_number, line in enumerate(doc[1].split("\n")):
            if line.strip(" \t\n\x0b\x0c\r"):
                if any(
                    is_within_edit_distance(line, seen_line, max_edits)
                    for seen_line in seen
                ):
                    removed_by_doc[doc].append(line_number)
                seen.add(line)
    removed_per_row = [removed_by_doc[doc_id, text or ""] for doc_id, text in rows]
    return [
        (
            doc_id,
            text
            and "\n".join(
                line
                for i, line in enumerate(text.split("\n"))
                if i not in removed_lines
            ),
            removed_lines,
        )
        for (doc_id, text), removed_lines in zip(rows, removed_per_row)
    ]


def apply_random_edits(line: str, rng: random.Random) -> str:
    for _ in range(rng.choice([0, 1, 1, 2, 3])):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_removed_lines_match_brute_force(spark, edits):
    rng = random.Random(edits)
    base_lines = [
        "ab",
        "aaaaaaaa",
        *(
            generate_text(seed, num_words)
            for seed, num_words in enumerate([1, 2, 3, 4, 5, 6, 8, 24])
        ),
    ]
    rows = [
        (
            i,
            "\n".join(
                apply_random_edits(rng.choice(base_lines), rng) for _ in range(5)
            ),
        )
        for i in range(30)
    ] + make_edge_case_rows(100)
    deduped_df = remove_duplicate_lines(documents(spark, rows), edits)
    assert sort_rows(
        deduped_df.select("doc_id", "text", "removed_lines").collect()
    ) == sort_rows(brute_force(rows, edits))


def test_deduplicates_long_lines_and_skips_lines_below_min_chars(spark):
    long_line = generate_text("long", 40_000)
    rows = [
        (1, f"{long_line}\nok"),
        (2, f"ok\n{long_line[:99_999]}#{long_line[99_999:]}"),
        (3, f"#{long_line[:7]}#{long_line[7:]}"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = remove_duplicate_lines(docs_df, min_chars=3)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df.select("doc_id", "removed_lines").collect()) == [
        (1, []),
        (2, [1]),
        (3, []),
    ]
