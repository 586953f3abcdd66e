"""Obfuscation-resistant toxicity scoring.

Text is modeled as the output of a noisy channel that replaces letters with homoglyphs, inserts separators and repeats
letters. Viterbi decoding recovers the most likely original of each word under a character model of the corpus, and
logistic regression over the restored words and their prefixes produces the score.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Interaction,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.kernels.arrays import (
    map_blocks,
    to_list_array,
    to_struct_array,
    iter_text_blocks,
)
from tablewatch.llm.kernels.channel import (
    ORDER,
    SYMBOLS,
    ChannelCosts,
    count_ngrams,
    deobfuscate_texts,
)
from tablewatch.llm.kernels.stems import brevity, extract_features
from tablewatch.llm.text import valid_utf8_text
from tablewatch.llm.work import MaterializeFn, work_tables

# Priors: the number of features that indicate toxicity, and the fraction of texts with such a feature that are toxic.
_EXPECTED_CUES, _CUE_PRECISION = 100, 0.8
_WEIGHT_VARIANCE = 16.0


class ToxicityModel(NamedTuple):
    """A character model and a logistic regression model over the sorted feature hashes in ``cues``.

    The first row of ``weights`` is applied unscaled. The second, for features that also occur in clean texts, is
    scaled by the text's brevity, since a long text is more likely to contain such a word by chance.
    """

    surprise: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    bias: float


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a character n-gram model on all texts with Witten-Bell smoothing.

    Returns a fixed-size 4 MB table of each symbol's surprisal in nats given the previous three. No labels are used.
    """

    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                counts += count_ngrams(batch["text"][block])
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": ngrams, "n": counts[ngrams]})

    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_partition_ngrams, "gram long, n long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["gram"].to_numpy(), totals["n"].to_numpy(), SYMBOLS**ORDER
    ).reshape([SYMBOLS] * ORDER)
    probability = np.full(SYMBOLS, 1 / SYMBOLS)
    for backoff in reversed(range(ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(backoff)))
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probability = (ngram_counts + n_distinct * probability) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    surprisal = -np.log(probability).astype(np.float32).ravel()
    # Treat consecutive separator characters as a single word boundary.
    surprisal[0] = 0
    return surprisal


def deobfuscate(
    docs: DataFrame, surprisal: np.ndarray, channel_costs: ChannelCosts = ChannelCosts()
) -> DataFrame:
    """Add a ``restored`` column with the lowercased, deobfuscated text (empty for a null text).

    Numbers and other words without letters are unchanged. Words longer than 64 characters are decoded in chunks.
    """
    surprisal_broadcast = docs.sparkSession.sparkContext.broadcast(surprisal)

    @F.arrow_udf("string")
    def deobfuscate_udf(texts: pa.Array) -> pa.Array:
        return map_blocks(
            lambda block: deobfuscate_texts(
                block, surprisal_broadcast.value, channel_costs
            ),
            texts,
        )

    return docs.withColumn("restored", deobfuscate_udf(valid_utf8_text()))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_features: int = 20_000,
    channel_costs: ChannelCosts = ChannelCosts(),
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on those with a ``toxic`` label of 0 or 1.

    The classifier uses the labels of at most ``max_examples`` IDs, sampled by hash. This limit allows the labels to be
    broadcast, so no text is shuffled. Null IDs and labels are skipped, and an ID with conflicting labels is treated as
    toxic. If no features are selected or either class is missing, every text scores the smoothed toxic base rate.
    """
    surprisal = train_character_model(docs)
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    with work_tables(docs.sparkSession) as materialize_fn:
        sample = materialize_fn(
            doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        examples = materialize_fn(
            deobfuscate(labelled, surprisal, channel_costs).select("toxic", "restored")
        )
        n_toxic, n_clean = examples.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        features, is_ambiguous = _select_features(
            examples, max_features, materialize_fn
        )
        if not (len(features) and n_toxic and n_clean):
            return ToxicityModel(
                surprisal,
                features[:0],
                np.zeros((2, 0)),
                math.log((n_toxic + 0.1) / (n_clean + 1)),
            )
        return ToxicityModel(
            surprisal,
            features,
            *_fit_weights(
                examples, features, is_ambiguous, n_toxic + n_clean, materialize_fn
            ),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, channel_costs: ChannelCosts = ChannelCosts()
) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1, based only on each row's full text. No shuffle is required.

    Each feature counts once, regardless of position. Null and empty texts score like any other text without features.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_block(texts: pa.Array) -> pa.Array:
        surprisal, features, weights, bias = model_broadcast.value
        restored = deobfuscate_texts(texts, surprisal, channel_costs)
        text_idx, feature_idx, _ = extract_features(restored, features)
        unambiguous_sum, ambiguous_sum = (
            np.bincount(text_idx, row[feature_idx], len(texts)) for row in weights
        )
        return pa.array(
            np.exp(
                -np.logaddexp(
                    0, -(bias + unambiguous_sum + ambiguous_sum * brevity(restored))
                )
            )
        )

    @F.arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return map_blocks(score_block, texts)

    return docs.withColumn("toxicity", toxicity_udf(valid_utf8_text()))


def _select_features(
    examples: DataFrame, max_features: int, materialize_fn: MaterializeFn
) -> tuple[np.ndarray, np.ndarray]:
    """Return features more likely to indicate toxicity than to occur by chance, and a mask of those in clean texts."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["restored"]):
                text_idx, feature_idx, features = extract_features(
                    batch["restored"][block]
                )
                is_toxic = np.asarray(batch["toxic"][block])[text_idx]
                toxic_counts, clean_counts = (
                    np.bincount(feature_idx[mask], minlength=len(features))
                    for mask in (is_toxic, ~is_toxic)
                )
                yield pa.record_batch(
                    {"cue": features, "toxic": toxic_counts, "clean": clean_counts}
                )

    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    counts = materialize_fn(
        examples.mapInArrow(count_features, "cue long, toxic long, clean long")
        .groupBy("cue")
        .agg(*sum_exprs)
    )
    n_toxic, n_clean, n_features = counts.agg(*sum_exprs, F.count("*")).first()
    base_rate = min(((n_toxic or 0) + 1) / ((n_toxic or 0) + (n_clean or 0) + 2), 0.5)
    log_likelihood_ratio = F.col("toxic") * math.log(_CUE_PRECISION / base_rate)
    log_likelihood_ratio += F.col("clean") * math.log(
        (1 - _CUE_PRECISION) / (1 - base_rate)
    )
    candidates = counts.filter(
        log_likelihood_ratio > math.log1p(n_features / _EXPECTED_CUES)
    ).orderBy(log_likelihood_ratio.desc(), "cue")
    selected = candidates.limit(max_features).toArrow().sort_by("cue")
    return selected["cue"].to_numpy(), selected["clean"].to_numpy() > 0


def _fit_weights(
    examples: DataFrame,
    features: np.ndarray,
    is_ambiguous: np.ndarray,
    n_examples: int,
    materialize_fn: MaterializeFn,
) -> tuple[np.ndarray, float]:
    """Fit all feature weights jointly, so features that merely co-occur with toxic words get no weight."""

    def featurize_block(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx, _ = extract_features(texts, features)
        return to_struct_array(
            cues=to_list_array(
                text_idx, len(texts), pa.array(feature_idx).cast(pa.string())
            ),
            brevity=brevity(texts),
        )

    @F.arrow_udf("struct<cues array<string>, brevity double>")
    def featurize_udf(texts: pa.Array) -> pa.Array:
        return map_blocks(featurize_block, texts)

    featurized = examples.select(
        F.col("toxic").cast("double").alias("label"),
        featurize_udf("restored").alias("text"),
    )
    train_df = materialize_fn(
        featurized.groupBy("label", "text.cues", "text.brevity").count()
    ).withColumn("full", F.lit(1.0))
    for stage in (
        VectorAssembler(inputCols=["full", "brevity"], outputCol="scales"),
        CountVectorizerModel.from_vocabulary(
            [str(i) for i in range(len(features))], "cues", "present"
        ),
        Interaction(inputCols=["scales", "present"], outputCol="both"),
        ElementwiseProduct(
            scalingVec=np.append(~is_ambiguous, is_ambiguous) * 1.0,
            inputCol="both",
            outputCol="features",
        ),
    ):
        train_df = stage.transform(train_df)
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1 / (_WEIGHT_VARIANCE * n_examples),
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = estimator.fit(train_df)
    return model.coefficients.toArray().reshape(2, -1), model.intercept
