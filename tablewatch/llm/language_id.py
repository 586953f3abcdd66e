"""Language identification with span-level labels for mixed-language text.

Each word's script determines its candidate languages, which are scored by character n-grams. Viterbi decoding then
finds the highest-scoring label sequence for each text, with a penalty for every language switch.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm.kernels.arrays import BLOCK_BYTES, map_blocks, iter_text_blocks
from tablewatch.llm.kernels.languages import (
    SCRIPTS,
    NUM_SLOTS,
    UNDETERMINED,
    LanguageModel,
    count_features,
    label_texts,
)
from tablewatch.llm.text import valid_utf8_text
from tablewatch.llm.work import work_tables

_MIN_SCRIPT_SHARE = 0.01
_BACKGROUND_SHARE = 0.01
_LANGUAGES_PER_BLOCK = 16


def train_language_model(
    labelled: DataFrame, max_languages: int = 200
) -> LanguageModel:
    """Train a model from the n-gram and script counts of all texts with a non-null ``lang``.

    N-grams are hashed into a fixed number of slots, so the model uses 1 MB per language regardless of corpus size.
    Raises ``ValueError`` if there are more than ``max_languages`` languages. If no labelled text has any letters, the
    model contains only ``und``.
    """

    def count_partition_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = sum(
                    count_features(texts[block]) for block in iter_text_blocks(texts)
                )
                slots = np.flatnonzero(counts).astype(np.int32)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(slots)),
                        "slot": slots,
                        "n": counts[slots],
                    }
                )

    texts = labelled.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    totals = (
        texts.mapInArrow(count_partition_features, "lang string, slot int, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
    )
    with work_tables(labelled.sparkSession) as save:
        language_counts = save(
            totals.groupBy("lang").agg(
                F.collect_list(F.struct("slot", "n")).alias("counts")
            )
        )
        if language_counts.count() > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        return _estimate_model(language_counts.toArrow())


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add a ``language`` struct column, computed from the text alone and without a shuffle.

    ``spans`` (``start``, ``stop``, ``lang``) cover the text using code point offsets. ``lang`` is the language with
    the most letters, with ties broken by training frequency. ``score`` is its fraction of the letters multiplied by
    the probability that those words are in that language. Null texts and texts without letters get ``und``, a score
    of 0 and no spans. Texts in an unknown script fall back to the most frequent language with a chance-level score.
    """
    return docs.withColumn(
        "language", _predict_language(docs.sparkSession, model, switch_penalty)
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Return the rows whose language score exceeds ``min_score``, without modifying them.

    In these rows, more than that fraction of the letters is confidently assigned to a single known language.
    """
    return docs.filter(
        _predict_language(docs.sparkSession, model, switch_penalty)["score"] > min_score
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, switch_penalty: float
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))
    # Memory per block scales with words times languages, so use smaller blocks when there are many languages.
    block_bytes = (
        BLOCK_BYTES
        * _LANGUAGES_PER_BLOCK
        // max(len(model.languages), _LANGUAGES_PER_BLOCK)
    )

    @F.arrow_udf(
        "struct<lang string, score double, spans array<struct<start long, stop long, lang string>>>"
    )
    def detect_language(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        return map_blocks(
            lambda block: label_texts(block, local_model, switch_penalty),
            texts,
            block_bytes,
        )

    return detect_language(valid_utf8_text())


def _estimate_model(language_counts: pa.Table) -> LanguageModel:
    """Build the model, smoothing with a shared background distribution to avoid bias toward low-resource languages."""
    names = language_counts["lang"].to_pylist() or [UNDETERMINED]
    counts = np.zeros((len(names), NUM_SLOTS + len(SCRIPTS)), np.float32)
    for row, sparse_counts in zip(counts, language_counts["counts"]):
        slots, slot_counts = sparse_counts.values.flatten()
        row[slots.to_numpy()] = slot_counts.to_numpy()
    order = sorted(
        range(len(names)),
        key=lambda lang_idx: (-counts[lang_idx, NUM_SLOTS:].sum(), names[lang_idx]),
    )
    ngram_freqs, script_counts = np.split(counts[order], [NUM_SLOTS], axis=1)
    ngram_freqs /= np.maximum(ngram_freqs.sum(axis=1, keepdims=True), 1)
    background = _BACKGROUND_SHARE * (ngram_freqs.mean(axis=0) + 1 / NUM_SLOTS)
    uses_script = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        [names[lang_idx] for lang_idx in order],
        np.log(ngram_freqs + background),
        uses_script,
    )
