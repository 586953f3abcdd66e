"""Build document keys, handle duplicate rows and apply per-document decisions back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.columns import ColumnOrName
from tablewatch.functions.identity import key_hash
from tablewatch.llm.text import text_or_empty

_EXPLODE_BATCH_SIZE = 10_000


def document_key(*extra_key_cols: ColumnOrName) -> Column:
    """Build a non-null key that sorts in document order and is equal only for duplicates.

    ``extra_key_cols`` are additional columns that must match for rows to count as duplicates.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnumbered"),
        F.col("doc_id").cast("long").alias("doc_id"),
        key_hash([text_or_empty(), *extra_key_cols]).alias("fingerprint"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document key as ``doc`` and its ``text``, replacing null text with an empty string."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def join_on_doc(
    texts: DataFrame, doc_attrs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join text rows to a narrow DataFrame with one row per ``doc``. A shuffle hash join avoids sorting the texts."""
    return texts.join(doc_attrs.hint("shuffle_hash"), "doc", how)


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``repeats``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("repeats"))


def expand_duplicates(collapsed: DataFrame) -> DataFrame:
    """Explode each row into ``repeats`` copies, indexed from 0 in ``repeat``. Scans ``collapsed`` twice.

    To avoid skew, rows with very high counts are split into batches and repartitioned before being exploded.
    """
    repeats = F.col("repeats")
    offset = F.col("repeat")
    regular_rows = collapsed.filter(repeats.between(1, _EXPLODE_BATCH_SIZE)).withColumn(
        "repeat", F.lit(0)
    )
    batch_offsets = F.explode(
        F.sequence(F.lit(0), repeats - 1, F.lit(_EXPLODE_BATCH_SIZE))
    )
    skewed_rows = (
        collapsed.filter(repeats > _EXPLODE_BATCH_SIZE)
        .withColumn("repeat", batch_offsets)
        .repartition("repeat")
    )
    repeat_indices = F.sequence(
        offset, F.least(offset + _EXPLODE_BATCH_SIZE, repeats) - 1
    )
    return regular_rows.unionByName(skewed_rows).withColumn(
        "repeat", F.explode(repeat_indices)
    )


def replicate_rows(
    docs: DataFrame,
    decisions: DataFrame,
    num_copies: Column,
    *extra_key_cols: ColumnOrName,
) -> DataFrame:
    """Replicate each document in ``docs``, with all columns, by the sum of ``num_copies`` over its decision rows.

    ``decisions`` has one row per row of ``docs``, with ``doc`` built by ``document_key(*extra_key_cols)`` and the
    document's row count in ``repeats``. If duplicates differ in other columns, one representative row is used for all.
    """
    keyed_rows = docs.select(
        document_key(*extra_key_cols).alias("doc"), F.struct("*").alias("row")
    )
    selected = decisions.select(
        "doc", "repeats", num_copies.cast("int").alias("times")
    ).filter(F.col("times") > 0)
    unique = selected.filter(F.col("repeats") == 1)
    duplicates = selected.filter(F.col("repeats") > 1)
    representative_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    representatives = (
        join_on_doc(keyed_rows, duplicates.select("doc").distinct())
        .groupBy("doc")
        .agg(representative_row)
    )
    # Rebalance because AQE cannot split a join skewed by a heavily duplicated document directly above an aggregate.
    joined = join_on_doc(keyed_rows, unique).unionByName(
        duplicates.join(representatives.hint("rebalance"), "doc")
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "times"))).select(
        "row.*"
    )
