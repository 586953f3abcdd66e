"""Predefined queries that run the corpus operators on a data directory's ``documents``, ``labels`` and ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    packing,
    quality,
    substring_dedup,
    toxicity,
    warc,
)
from tablewatch.queries.inputs import load
from tablewatch.workspace import new_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    cleaned = line_dedup.remove_duplicate_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count metrics, whether it passes the quality rules, and which rules it fails."""
    evaluated = quality.evaluate_quality(load(spark, data_dir, "documents"))
    return evaluated.select("doc_id", "quality.*").select(
        "doc_id", *quality.COUNT_METRICS, "base_failed", "kept", "failed_rules"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix with round-robin source weights 5, 2 and 1."""
    plan = mixing.plan_mix(
        load(spark, data_dir, "documents"), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and return each document's removed size, spans and remaining-text digest."""
    return substring_dedup.remove_duplicate_substrings(
        load(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read it back, and return the record metadata."""
    archive_dir = new_scratch_dir(spark)
    warc.write_archive(load(spark, data_dir, "pages"), archive_dir)
    # For response records, compute the digest and size from the payload read back; revisit records only have headers.
    digest = F.coalesce(
        warc.sha1_base32(F.col("payload")), F.substring_index("payload_digest", ":", -1)
    )
    return warc.read_archive(spark, archive_dir).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        F.col("refers_to_page").alias("refers_to"),
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest ID as kept."""
    duplicates = exact_dedup.find_exact_duplicates(load(spark, data_dir, "documents"))
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def detect_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = toxicity.train_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    near_duplicates = jaccard_join.find_near_duplicates(
        load(spark, data_dir, "documents")
    )
    return near_duplicates.select("doc_id", "class_id", "n_links", "class_size", "kept")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return packing_layout(load(spark, data_dir, "documents"))


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a third of the documents from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    return language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.spans",
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token IDs with a checksum to avoid shuffling tokens."""
    pieces = packing.tokenize_and_split(docs)
    packed = packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "repeat",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. A null ID yields null, excluding the row from training and holdout."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
