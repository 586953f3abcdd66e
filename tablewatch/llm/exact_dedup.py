"""Exact deduplication using content-defined chunking.

Texts are split into chunks. Each distinct chunk is shuffled once per task that holds it, so that its bytes can be
checked for chunk ID collisions. Each document is then represented by its *recipe*, the ordered list of its chunk IDs,
and two texts are equal if and only if their recipes are equal. Texts are never shuffled as a whole.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.corpus import (
    collapse_duplicates,
    select_keyed_texts,
    replicate_rows,
    expand_duplicates,
)
from tablewatch.llm.kernels.chunks import chunk_spans
from tablewatch.llm.text import evaluate_once
from tablewatch.llm.work import MaterializeFn, work_tables
from tablewatch.workspace import materialize

_DIGEST_BYTES = 32


def chunk_documents(
    docs: DataFrame, mean_bytes: int = 2048, id_bytes: int = 12
) -> DataFrame:
    """Return each row's ``doc`` key, ``text_sha256`` and ordered ``chunks`` (structs of ``id`` and ``content``)."""

    @F.arrow_udf("array<struct<start int, size int>>")
    def chunk_spans_udf(texts: pa.Array) -> pa.Array:
        return chunk_spans(texts, mean_bytes)

    def build_chunk(text_bytes: Column, span: Column) -> Column:
        content = F.substring(text_bytes, span["start"] + 1, span["size"])
        return F.struct(
            F.substring(F.unhex(F.sha2(content, 256)), 1, id_bytes).alias("id"),
            content.alias("content"),
        )

    text_bytes = F.col("text").cast("binary")
    chunks = evaluate_once(
        F.struct(text_bytes.alias("data"), chunk_spans_udf("text").alias("spans")),
        lambda inputs: F.transform(
            inputs["spans"], lambda span: build_chunk(inputs["data"], span)
        ),
    )
    return select_keyed_texts(docs).select(
        "doc", F.sha2(text_bytes, 256).alias("text_sha256"), chunks.alias("chunks")
    )


def find_exact_duplicates(
    docs: DataFrame, mean_bytes: int = 2048, id_bytes: int = 12
) -> DataFrame:
    """Group rows with byte-identical texts and mark the row with the largest ID in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``n_chunks`` for each row, plus the
    columns required by ``replicate_rows``. Null and empty texts form one group. Exactly one row per group is kept,
    even if rows are repeated. A row with a null ID is kept only if all IDs in its group are null. The chunk and
    chunk ID sizes affect performance but not the grouping.
    """
    with work_tables(docs.sparkSession) as save:
        recipes = _build_verified_recipes(docs, mean_bytes, id_bytes, save)
        groups = recipes.groupBy("recipe").agg(
            F.max("doc.doc_id").alias("keep_id"), F.sum("repeats").alias("size")
        )
        with_groups = recipes.join(
            save(groups.filter(F.col("size") > 1)), "recipe", "left"
        )
        collapsed = materialize(
            with_groups.withColumn("n_chunks", F.size("recipe")).drop("recipe")
        )
    keep_id = F.coalesce("keep_id", "doc.doc_id")
    return expand_duplicates(collapsed).select(
        "doc.doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (keep_id.eqNullSafe(F.col("doc.doc_id")) & (F.col("repeat") == 0)).alias(
            "kept"
        ),
        *("text_sha256", "n_chunks", "doc", "repeats"),
    )


def drop_exact_duplicates(docs: DataFrame, mean_bytes: int = 2048) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their original columns."""
    return replicate_rows(docs, find_exact_duplicates(docs, mean_bytes), F.col("kept"))


def _build_verified_recipes(
    docs: DataFrame, mean_bytes: int, id_bytes: int, save: MaterializeFn
) -> DataFrame:
    """Build each document's ``recipe``, retrying with longer chunk IDs on a hash collision.

    A single aggregation deduplicates both chunks and documents, so the texts are scanned only once.
    """
    document = F.struct("doc", "text_sha256", F.col("chunks.id").alias("recipe"))
    chunked = chunk_documents(docs, mean_bytes, id_bytes).select(
        document.alias("document"), "chunks"
    )
    entries = chunked.select(
        "document", F.explode_outer(F.array_append("chunks", None)).alias("chunk")
    )
    entries = entries.select(
        F.when(F.isnull("chunk"), F.col("document")).alias("document"), "chunk.*"
    )
    collapsed = save(collapse_duplicates(entries).drop("content"))

    contents_per_id = collapsed.filter(F.isnotnull("id")).groupBy("id").count()
    if save(contents_per_id.filter(F.col("count") > 1)).isEmpty():
        return collapsed.filter(F.isnull("id")).select("document.*", "repeats")
    if id_bytes >= _DIGEST_BYTES:
        raise ValueError("two different chunks have the same SHA-256 digest")
    return _build_verified_recipes(docs, mean_bytes, 2 * id_bytes, save)
