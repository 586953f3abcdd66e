"""Compute an anomaly score for each observation relative to its table's history."""

from functools import reduce
from itertools import combinations_with_replacement, starmap
from operator import mul, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.times import epoch_second
from tablewatch.kernels.gaussian import fit_models
from tablewatch.operators.skew import find_hot_keys, lookup_join
from tablewatch.schemas import BATCH_ID, NAME_COLUMNS, OBSERVED_AT
from tablewatch.workspace import materialize

# Counts are compared on a log scale.
_COUNT_METRICS = ("size_mb", "tbl_rows", "estimated_visible_rows")
# Per-metric variation that is considered normal even for a table whose values have never changed.
_NOISE_FLOORS = {
    "size_mb": 0.05,
    "tbl_rows": 0.02,
    "estimated_visible_rows": 0.02,
    "unsorted": 1.0,
    "stats_off": 1.0,
    "vacuum_sort_benefit": 1.0,
    "skew_rows": 0.1,
    "skew_sortkey1": 0.1,
}
_VARIABLES = ("day", *_NOISE_FLOORS)
# Rows more than this many interquartile ranges from the median are excluded from the fit.
_FENCE_MULTIPLIER = 4
_SKETCH_ACCURACY = 1000
_SCORE_DIGITS = 3
_SECONDS_PER_DAY = 86_400


def score_observations(log: DataFrame) -> DataFrame:
    """Return an anomaly ``score`` and its top contributing metric, ``main_measure``, for every log row.

    Each table is modelled by a linear time trend per metric and the covariance of the residuals. The score is the
    Mahalanobis distance from the trend: about 1 to 3 for normal rows and higher for a spike, or when normally
    correlated metrics diverge. A null metric is treated as normal.

    A spike must not inflate the covariance that it is scored against. Rows far outside their table's quartiles are
    therefore excluded from the fit, and every other row gets a leave-one-out score.

    The quartiles are approximate and the model is fitted from sums of products. Both are applied through a join and
    built-in expressions, so a table's rows are never collected in a single task or sent to Python.
    """
    metric_cols = [
        (F.log1p(name) if name in _COUNT_METRICS else F.col(name).cast("double")).alias(
            name
        )
        for name in _NOISE_FLOORS
    ]
    day = epoch_second(OBSERVED_AT) / _SECONDS_PER_DAY
    observations = log.select(
        *NAME_COLUMNS, BATCH_ID, OBSERVED_AT, day.alias("day"), *metric_cols
    )
    hot_keys = find_hot_keys(observations, NAME_COLUMNS)
    flagged = materialize(
        lookup_join(
            observations, _compute_quartiles(observations), NAME_COLUMNS, hot=hot_keys
        ).select(*observations.columns, _is_inlier())
    )
    fitted = lookup_join(
        flagged, _fit(flagged.filter("is_typical")), NAME_COLUMNS, hot=hot_keys
    )

    num_metrics = len(_NOISE_FLOORS)
    residuals = [F.col(f"residual_{name}") for name in _NOISE_FLOORS]
    fitted = fitted.withColumns(
        {f"residual_{name}": _residual(i) for i, name in enumerate(_NOISE_FLOORS)}
    )
    precision = [
        [
            F.col("model")[2 * num_metrics + 1 + i * num_metrics + j]
            for j in range(num_metrics)
        ]
        for i in range(num_metrics)
    ]
    weighted_residuals = [sum(map(mul, row, residuals)) for row in precision]
    # Without a higher-order function, codegen would put the products in one method too large for the JVM to compile.
    contributions = F.zip_with(
        F.array(*residuals), F.array(*weighted_residuals), lambda x, y: x * y
    )
    scored = fitted.withColumn("shares", contributions)

    squared_dist = F.abs(sum(F.col("shares")[i] for i in range(num_metrics)))
    # The leave-one-out distance has a closed form. It is bounded by the distance under the noise floors alone.
    noise_bound = sum(
        (residual / noise_floor) ** 2
        for residual, noise_floor in zip(residuals, _NOISE_FLOORS.values())
    )
    count = F.col("fitted_rows")
    loo_squared_dist = F.least(
        count * squared_dist / F.greatest(count - 1 - squared_dist, F.lit(1e-9)),
        noise_bound,
    )
    score = F.round(
        F.sqrt(
            F.zeroifnull(
                F.when(F.col("is_typical"), loo_squared_dist).otherwise(squared_dist)
            )
        ),
        _SCORE_DIGITS,
    )
    top_metric = F.get(
        F.lit(list(_NOISE_FLOORS)),
        F.array_position("shares", F.array_max("shares")) - 1,
    )
    main_measure = F.when(F.col("score") > 0, top_metric).alias("main_measure")
    return scored.withColumn("score", score).select(
        *NAME_COLUMNS, BATCH_ID, OBSERVED_AT, "score", main_measure
    )


def _compute_quartiles(df: DataFrame) -> DataFrame:
    quartiles = (
        F.percentile_approx(name, [0.25, 0.5, 0.75], _SKETCH_ACCURACY).alias(
            f"{name}_q"
        )
        for name in _NOISE_FLOORS
    )
    return df.groupBy(*NAME_COLUMNS).agg(*quartiles)


def _is_inlier() -> Column:
    def is_outlier(name: str, noise_floor: float) -> Column:
        q1, median, q3 = (F.col(f"{name}_q")[i] for i in range(3))
        return F.abs(F.col(name) - median) > _FENCE_MULTIPLIER * (q3 - q1 + noise_floor)

    return (
        ~reduce(or_, starmap(is_outlier, _NOISE_FLOORS.items())).eqNullSafe(True)
    ).alias("is_typical")


def _residual(metric_index: int) -> Column:
    """Return a metric's deviation from its trend, or 0 if the metric is null."""
    model = F.col("model")
    trend = model[metric_index + 1] + model[
        len(_VARIABLES) + metric_index
    ] * F.zeroifnull(F.col("day") - model[0])
    return F.zeroifnull(F.col(_VARIABLES[metric_index + 1]) - trend)


def _fit(df: DataFrame) -> DataFrame:
    """Fit a ``model`` for each table. Moments are aggregated per null pattern, of which there are at most 512."""
    noise_floors = list(_NOISE_FLOORS.values())
    not_null_flags = {f"has_{name}": F.isnotnull(name) for name in _VARIABLES}
    terms = [F.lit(1.0), *map(F.zeroifnull, _VARIABLES)]
    product_sums = [F.sum(x * y) for x, y in combinations_with_replacement(terms, 2)]
    moments = F.array(
        *(F.col(flag).cast("double") for flag in not_null_flags), *product_sums
    )
    fit_udf = F.arrow_udf(
        lambda groups: fit_models(groups, noise_floors), "array<double>"
    )
    return (
        df.withColumns(not_null_flags)
        .groupBy(*NAME_COLUMNS, *not_null_flags)
        .agg(moments.alias("moments"), F.count("*").alias("rows"))
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.collect_list("moments").alias("per_pattern"),
            F.sum("rows").alias("fitted_rows"),
        )
        .select(*NAME_COLUMNS, "fitted_rows", fit_udf("per_pattern").alias("model"))
    )
