"""Sample corpora and shared helpers for the LLM tests. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "doc row repeats repeat times kept key size quality weight language spans data digest group count before "
    "removed removed_lines restored toxic toxicity length piece content payload page with.dot"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung ich keit ver ge ä ü zu pf tz".split(),
    "es": "ción os as que ll rr ñ ez ado ía ja ue".split(),
    "ru": "пр ост ов ен ни ко ра ли ть жи".split(),
}


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate deterministic pseudo-random words from the syllables of ``lang``."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Repartition ``df`` and add ``CLASHING_COLUMNS`` plus a non-groupable map column."""
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS} | {"tags": F.create_map()}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``make_documents_table`` and add the clashing columns."""
    return with_clashing_columns(spark.createDataFrame(make_documents_table(rows)))


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows covering null, empty, blank and special-character text, duplicates, and null IDs."""
    duplicate_row = (first_id + 5, generate_text("repeated", 40))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\n "),
        (first_id + 3, "12345 !!! \x00\x00\x00\x00\x00\x00\x00\x00\x00 ..."),
        (first_id + 4, "𝒳 naïve 😀 İstanbul 日本語\x0bend\x0c"),
        *[duplicate_row] * 3,
        (None, generate_text("unnumbered", 40)),
        (None, None),
    ]


def sorted_distinct_docs(rows: Iterable[tuple]) -> list[tuple]:
    """Return the distinct ``(doc_id, text)`` pairs sorted by ID, nulls last."""
    return sorted(
        {(row[0], row[1] or "") for row in rows},
        key=lambda row: (row[0] is None, row[0] or 0),
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
