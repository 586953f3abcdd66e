"""Substring deduplication using suffix arrays built with prefix-free parsing.

The corpus suffix array can be built per shard, as long as identical windows land in the same shard. Each window is
therefore partitioned by its anchor, a short substring of the window. A window whose anchor is unique in the corpus
cannot be a duplicate and is never shuffled. The rest are shuffled as passages into fixed-size shards. This makes each
shard highly repetitive, which is the case prefix-free parsing is designed for. Anchors are used only for
partitioning; windows are compared byte for byte.

Among texts with the same SHA-256 digest, only the first is sorted, since every window in the others is a duplicate.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.corpus import join_on_doc, select_keyed_texts
from tablewatch.llm.kernels.anchors import find_anchor_runs
from tablewatch.llm.kernels.arrays import map_blocks
from tablewatch.llm.kernels.suffixes import judge_passages
from tablewatch.llm.text import evaluate_once
from tablewatch.llm.work import MaterializeFn, work_tables
from tablewatch.workspace import materialize


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also starts earlier in the input.

    Matches may overlap but never cross document boundaries. For each row, returns ``doc_id``, ``n_bytes``, the maximal
    removed ``spans`` (``start``, ``stop``) and the remaining bytes as ``kept``, which is binary because a span may
    split a multibyte character. Nothing is removed from texts that are null, empty or shorter than ``length``, and
    duplicate rows of a document all get the same result. ``shard_bytes`` controls how much data a task sorts at a
    time and does not affect the result.
    """
    if not 8 <= length <= 100_000:
        raise ValueError("length must be between 8 and 100,000 bytes")
    texts = select_keyed_texts(docs).select(
        "doc", F.col("text").cast("binary").alias("data")
    )
    with work_tables(docs.sparkSession) as materialize_fn:
        duplicate_runs = _find_duplicate_runs(
            texts, length, shard_bytes, materialize_fn
        )
        run = F.struct(
            "start", (F.col("start") + F.col("windows") + length - 1).alias("stop")
        )
        spans = materialize(
            duplicate_runs.groupBy("doc").agg(
                evaluate_once(F.sort_array(F.collect_list(run)), _merge_runs).alias(
                    "spans"
                )
            )
        )
    with_spans = join_on_doc(texts, spans, "left")
    return with_spans.select(
        "doc.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.when(F.isnull("spans"), F.col("data"))
        .otherwise(evaluate_once(F.col("data"), _remove_spans))
        .alias("kept"),
    )


def _find_duplicate_runs(
    texts: DataFrame, length: int, shard_bytes: int, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return ``doc``, ``start`` and the number of ``windows`` for each run of windows that duplicate earlier ones.

    To handle skew, passages whose anchor would overflow a shard are distributed across all shards. Windows not
    identified as duplicates there are sorted in a second pass, partitioned by their full contents. By then each
    window remains at most once per shard, regardless of its original frequency.
    """

    def classify_passages(passages: DataFrame) -> DataFrame:
        schema = (
            passages.select("doc")
            .schema.add("start", "integer")
            .add("windows", "integer")
            .add("data", "binary")
        )
        return materialize_fn(
            passages.groupBy("shard").applyInArrow(
                lambda shard: judge_passages(shard, length), schema
            )
        )

    texts = _deduplicate_documents(
        texts.filter(F.length("data") >= length), materialize_fn
    )
    # The anchors take half as much storage as the texts, so delete them before shuffling the passages.
    with work_tables(texts.sparkSession) as materialize_temp:
        fingerprints = materialize_temp(_fingerprint_documents(texts, length))
        duplicate_docs = materialize_fn(
            _find_duplicate_document_runs(fingerprints, materialize_temp)
        )
        candidates = materialize_fn(
            _find_candidate_runs(
                fingerprints, duplicate_docs, length, shard_bytes, materialize_temp
            )
        )
    classified = classify_passages(_extract_passages(texts, candidates, length))
    unresolved = classified.filter(F.isnotnull("data"))
    if n_windows := unresolved.agg(F.sum("windows")).first()[0]:
        window = F.substring("data", F.col("shift") + 1, length)
        exploded_windows = unresolved.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
        ).select(
            "doc",
            (F.col("start") + F.col("shift")).alias("start"),
            window.alias("data"),
            F.lit(False).alias("spread"),
            F.pmod(
                F.xxhash64(window), F.lit(math.ceil(n_windows * length / shard_bytes))
            ).alias("shard"),
        )
        classified = classified.unionByName(classify_passages(exploded_windows))
    return classified.filter(F.isnull("data")).drop("data").unionByName(duplicate_docs)


def _fingerprint_documents(texts: DataFrame, length: int) -> DataFrame:
    """Compute each document's ``digest``, number of ``windows``, and ``runs`` of windows that share an anchor."""

    @F.arrow_udf("array<struct<anchor long, start int, windows int, recurs boolean>>")
    def anchor_runs_udf(data: pa.Array) -> pa.Array:
        return map_blocks(lambda block: find_anchor_runs(block, length), data)

    digest = F.unhex(F.sha2("data", 256))
    n_windows = F.length("data") - length + 1
    return texts.select(
        "doc",
        digest.alias("digest"),
        n_windows.alias("windows"),
        anchor_runs_udf("data").alias("runs"),
    )


def _find_duplicate_document_runs(
    fingerprints: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return one run covering all windows for each document that is an exact duplicate of an earlier one."""
    groups = fingerprints.groupBy("digest").agg(
        F.min("doc").alias("first"), F.count("*").alias("size")
    )
    duplicates = fingerprints.join(
        materialize_fn(groups.filter(F.col("size") > 1)), "digest"
    )
    return duplicates.filter(F.col("doc") != F.col("first")).select(
        "doc", F.lit(0).alias("start"), "windows"
    )


def _find_candidate_runs(
    fingerprints: DataFrame,
    duplicate_docs: DataFrame,
    length: int,
    shard_bytes: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return each non-duplicate document's ``runs`` whose anchor occurs more than once, each assigned a ``shard``."""
    anchor_runs = join_on_doc(fingerprints, duplicate_docs, "left_anti").select(
        F.inline("runs")
    )
    anchor_stats = anchor_runs.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias("seen"),
        F.sum(F.col("windows") + length - 1).alias("bytes"),
    )
    repeated_anchors = materialize_fn(
        anchor_stats.filter(F.col("seen") > 1).drop("seen")
    )
    n_shards = math.ceil(
        (repeated_anchors.agg(F.sum("bytes")).first()[0] or 1) / shard_bytes
    )

    is_skewed = F.col("bytes") > shard_bytes
    shard_hash = F.when(is_skewed, F.xxhash64("doc", "start")).otherwise(
        F.xxhash64("anchor")
    )
    candidate = F.struct(
        "start",
        "windows",
        is_skewed.alias("spread"),
        F.pmod(shard_hash, F.lit(n_shards)).alias("shard"),
    )
    matched_runs = fingerprints.select("doc", F.inline("runs")).join(
        repeated_anchors.hint("shuffle_hash"), "anchor"
    )
    # An outer join reuses the aggregation's shuffle; an anti join would be pushed below the aggregation.
    candidates = join_on_doc(
        matched_runs.groupBy("doc").agg(F.collect_list(candidate).alias("runs")),
        duplicate_docs,
        "left",
    )
    return candidates.filter(F.isnull("windows")).select("doc", "runs")


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return one row per candidate run, with the bytes it covers."""

    def build_passage(data: Column, run: Column) -> Column:
        passage = F.substring(data, run["start"] + 1, run["windows"] + length - 1)
        return F.struct(
            passage.alias("data"),
            *(run[name].alias(name) for name in ("start", "spread", "shard")),
        )

    passages = evaluate_once(
        F.col("data"),
        lambda data: F.transform("runs", lambda run: build_passage(data, run)),
    )
    return join_on_doc(texts, candidates).select("doc", F.inline_outer(passages))


def _deduplicate_documents(
    texts: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Drop duplicate document rows. Keys are counted first to avoid shuffling texts when there are no duplicates."""
    return (
        texts
        if materialize_fn(
            texts.groupBy("doc").count().filter(F.col("count") > 1)
        ).isEmpty()
        else materialize_fn(texts.distinct())
    )


def _merge_runs(runs: Column) -> Column:
    """Merge adjacent or overlapping sorted runs. Runs are never nested, so their end offsets are also sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["stop"] < right["start"], F.lit(True))

    start_runs = F.filter(runs, lambda run, i: has_gap(F.get(runs, i - 1), run))
    end_runs = F.filter(runs, lambda run, i: has_gap(run, F.get(runs, i + 1)))
    return F.zip_with(
        start_runs,
        end_runs,
        lambda a, b: F.struct(a["start"].alias("start"), b["stop"].alias("stop")),
    )


def _remove_spans(data: Column) -> Column:
    starts = F.array_prepend("spans.stop", 0)
    stops = F.array_append("spans.start", F.length(data))
    # Casting between binary and string preserves the bytes.
    parts = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(data, start + 1, stop - start).cast("string"),
    )
    return F.concat_ws("", parts).cast("binary")
