"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.corpus import document_key, replicate_rows, expand_duplicates
from tablewatch.llm.text import (
    SYMBOL_PATTERN,
    count_matches,
    text_or_empty,
    split_words,
)
from tablewatch.llm.work import get_shuffle_partitions
from tablewatch.operators.keyed import join_on_keys
from tablewatch.operators.running import with_preceding_aggregates, with_row_number
from tablewatch.operators.skew import Measure
from tablewatch.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFn = Callable[[DataFrame], DataFrame]

_MIN_QUALITY = 1e-12


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Return a weight function that looks up sources by name, using ``default`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Return a weight function that assigns weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [], [F.asc_nulls_last("source")], "weight")
        weight_index = ((F.col("weight") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )

    return add_weights


def prose_quality_score() -> Column:
    """Return a cheap quality score in (0, 1]: the distinct line ratio, halved at one markup symbol per 50 characters."""
    text = text_or_empty()
    lines = F.split(text, "\n")
    symbol_ratio = count_matches(SYMBOL_PATTERN, text) / F.greatest(
        F.length(text), F.lit(1)
    )
    return F.size(F.array_distinct(lines)) / F.size(lines) / (1 + 50 * symbol_ratio)


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFn,
    quality: Column | None = None,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row appears in the mix. Texts are read once and never shuffled.

    The budget is ``budget_share`` of the total size (word count by default), allocated to sources by weight. Each
    ``target`` is capped at ``max_epochs`` times the ``source_size``, and the excess is redistributed to other sources.
    A source first contributes as many full epochs as fit. To sample the remainder, each row gets an exponential key
    divided by its ``quality``, and rows are selected in key order as long as that moves the source closer to its
    target, so the error is at most half a document.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``epochs`` and ``taken`` for each row, plus
    the columns required by ``apply_mix``. Sampling keys derive from a row hash, so results are deterministic
    regardless of partitioning. A null source is treated as its own source, a null size as 0, and rows with null or
    non-positive quality are sampled last. Duplicate rows share their maximum size and quality but get independent
    keys. A source with no size or weight contributes nothing.
    """
    doc_metrics = docs.select(
        document_key("source").alias("doc"),
        "source",
        F.zeroifnull(F.size(split_words(text_or_empty())) if size is None else size)
        .cast("long")
        .alias("size"),
        (prose_quality_score() if quality is None else quality)
        .cast("double")
        .alias("quality"),
    )
    max_exprs = [F.max(name).alias(name) for name in ("size", "quality")]
    deduplicated = materialize(
        doc_metrics.groupBy("doc", "source").agg(
            *max_exprs, F.count("*").alias("repeats")
        )
    )
    sources = deduplicated.groupBy("source").agg(
        F.sum(F.col("size") * F.col("repeats")).alias("source_size")
    )
    targets = _compute_source_targets(
        materialize(weight_fn(materialize(sources))), budget_share, max_epochs
    )
    candidates = _with_cumulative_size(
        expand_duplicates(deduplicated).withColumn("key", _exponential_key(seed)),
        targets,
    )

    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    epochs = full_epochs + (F.col("before") + F.col("size") / 2 < remainder).cast("int")
    return candidates.select(
        *("doc.doc_id", "source", "size", "source_size", "target"),
        epochs.cast("int").alias("epochs"),
        (epochs * F.col("size")).alias("taken"),
        *("doc", "repeats"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each row of ``docs``, unchanged, as many times as ``plan_mix`` specifies."""
    return replicate_rows(
        docs,
        materialize(plan.select("doc", "repeats", "epochs")),
        F.col("epochs"),
        "source",
    )


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by non-iterative water-filling. Sources reach their caps in order of cap / weight. Capping
    each prefix gives a candidate allocation per unit of weight for the rest; the largest is the correct one.
    """
    cap = F.col("source_size").cast("double") * max_epochs
    weight = F.greatest("weight", F.lit(0.0))
    total_size, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum(weight))
    ).first()
    capped_sums = {
        "full_size": Measure(F.sum, cap),
        "full_weight": Measure(F.sum, weight),
    }
    prefix_sums = with_preceding_aggregates(
        sources.filter(weight > 0),
        [],
        [F.try_divide(cap, weight), "source"],
        capped_sums,
    )
    remaining_budget = budget_share * total_size - F.zeroifnull("full_size")
    size_per_weight = prefix_sums.agg(
        F.max(
            F.try_divide(remaining_budget, total_weight - F.zeroifnull("full_weight"))
        )
    ).first()[0]
    return sources.select(
        "source",
        "source_size",
        F.least(cap, weight * (size_per_weight or 0.0)).alias("target"),
    )


def _exponential_key(seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc", "repeat"), 12) + 0.5
    ) / 2.0**52
    quality = F.greatest(F.nanvl("quality", F.lit(0.0)), F.lit(_MIN_QUALITY))
    return -F.log(uniform) / quality


def _with_cumulative_size(df: DataFrame, source_targets: DataFrame) -> DataFrame:
    """Add the per-source columns and ``before``, the total size of rows in the same source with smaller keys.

    To avoid skew, each source is bucketed into key ranges of equal width on a log scale. The density of log(key) is
    below 1/e for any quality distribution, so no bucket holds more than one task's share of its source. Only the
    bucket totals are summed in a single partition.
    """
    bucket = F.floor(F.log("key") * get_shuffle_partitions(df))
    bucketed = df.withColumn("range", F.struct("source", bucket.alias("step"))).drop(
        "source"
    )
    bucket_totals = (
        bucketed.groupBy("range")
        .agg(F.sum("size").alias("size"))
        .withColumn("source", F.col("range.source"))
    )

    def sum_preceding_sizes(partition_col: str, *order_cols: str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("size").over(window))

    bucket_offsets = bucket_totals.select(
        "source", "range", sum_preceding_sizes("source", "range.step").alias("before")
    )
    with_offsets = bucketed.join(
        join_on_keys(bucket_offsets, source_targets, ["source"]), "range"
    )
    return with_offsets.withColumn(
        "before", F.col("before") + sum_preceding_sizes("range", "key", "doc", "repeat")
    )
