"""Predict which tables will soon reach the unsorted threshold and need a vacuum."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.times import to_day
from tablewatch.operators.keyed import join_on_keys
from tablewatch.reports.growth import compute_daily_max
from tablewatch.reports.storage import UNSORTED_THRESHOLD
from tablewatch.schemas import NAME_COLUMNS, OBSERVED_AT
from tablewatch.workspace import materialize

_RIDGE_PENALTY = 1e-4
# Floating-point sums vary slightly with task completion order. Rounding makes the coefficients reproducible.
_COEFFICIENT_DIGITS = 4
# Keeps the logarithm finite for a table that never drifts.
_MIN_DRIFT = 0.1
# Cap on the ratio of an increase to the remaining headroom; larger ratios add no signal.
_AMPLE = 2


def vacuum_risk(
    log: DataFrame,
    cutoff: date,
    horizon_days: int = 7,
    threshold: float = UNSORTED_THRESHOLD,
) -> DataFrame:
    """Predict the probability that each table below ``threshold`` on the cutoff date reaches it within the horizon.

    A logistic regression is trained on every earlier (table, day) pair whose label was known by the cutoff. No data
    after the cutoff is read.
    """
    daily_unsorted = compute_daily_max(
        log.filter(to_day(OBSERVED_AT) <= F.lit(cutoff)), "unsorted"
    )
    examples = materialize(
        _build_examples(daily_unsorted, horizon_days, threshold).filter(
            F.col("unsorted") < threshold
        )
    )
    log_odds = _fit(
        examples.filter(F.col("day") <= F.lit(cutoff - timedelta(horizon_days)))
    )
    return examples.filter(F.col("day") == F.lit(cutoff)).select(
        *NAME_COLUMNS,
        F.col("unsorted").alias("unsorted_now"),
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def backtest_vacuum_risk(
    log: DataFrame,
    cutoff: date,
    horizon_days: int = 7,
    threshold: float = UNSORTED_THRESHOLD,
) -> DataFrame:
    """Return the ``vacuum_risk`` predictions with ``needed_vacuum``, the actual outcome after the cutoff."""
    in_horizon = to_day(OBSERVED_AT).between(
        F.lit(cutoff + timedelta(1)), F.lit(cutoff + timedelta(horizon_days))
    )
    positives = (
        log.filter(in_horizon & (F.col("unsorted") >= threshold))
        .select(*NAME_COLUMNS, F.lit(True).alias("needed"))
        .distinct()
    )
    return join_on_keys(
        vacuum_risk(log, cutoff, horizon_days, threshold),
        positives,
        NAME_COLUMNS,
        "left",
    ).select(
        *NAME_COLUMNS,
        "unsorted_now",
        F.isnotnull("needed").alias("needed_vacuum"),
        "probability",
    )


def _build_examples(
    daily_unsorted: DataFrame, horizon_days: int, threshold: float
) -> DataFrame:
    """Build each day's features from its history and its label from the following days. Windows hold one row per day."""
    window = Window.partitionBy(*NAME_COLUMNS).orderBy("day_no")
    unsorted_pct = F.col("level")
    delta = F.col("step")
    increase = F.greatest(delta, F.lit(0))
    age_days = F.col("day_no") - F.min("day_no").over(window) + 1
    headroom = threshold - unsorted_pct
    mean_drift = F.sum(increase).over(window) / age_days * horizon_days
    recent_drift = F.sum(increase).over(window.rangeBetween(1 - horizon_days, 0))
    early_vacuums = F.count_if(
        (delta < -unsorted_pct) & (unsorted_pct - delta < threshold)
    ).over(window)
    features = {
        "room left": F.log(headroom),
        "usual drift": F.log(mean_drift + _MIN_DRIFT),
        "recent drift": F.log(recent_drift + _MIN_DRIFT),
        "usual drift over room": F.least(
            F.try_divide(mean_drift, headroom), F.lit(_AMPLE)
        ),
        "largest jump over room": F.least(
            F.try_divide(F.max(increase).over(window), headroom), F.lit(_AMPLE)
        ),
        "share of days with a rise": F.count_if(delta > 0).over(window) / age_days,
        "rate of vacuums in good time": F.sqrt(early_vacuums / age_days),
        "was badly unsorted before": F.max(unsorted_pct).over(window) >= threshold,
        "youth": 1 / F.sqrt(age_days),
    }
    reaches_threshold = (
        F.max(unsorted_pct).over(window.rangeBetween(1, horizon_days)) >= threshold
    )
    return (
        daily_unsorted.withColumns(
            {"day_no": F.unix_date("day"), "level": F.col("unsorted").cast("double")}
        )
        .withColumn("step", unsorted_pct - F.lag(unsorted_pct).over(window))
        .select(
            *NAME_COLUMNS,
            "day",
            "unsorted",
            F.array(*(feature.cast("double") for feature in features.values())).alias(
                "inputs"
            ),
            F.when(reaches_threshold, 1.0).otherwise(0.0).alias("label"),
        )
    )


def _fit(train_df: DataFrame) -> Column:
    """Return the fitted log-odds as an expression over ``inputs``, using a smoothed base rate if a class is missing."""
    num_examples, num_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positive in (0, num_examples):
        return F.log(F.lit((num_positive + 1) / (num_examples - num_positive + 1)))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-3
    )
    model = regression.fit(
        train_df.select(array_to_vector(F.col("inputs")).alias("features"), "label")
    )
    weights = [
        round(float(weight), _COEFFICIENT_DIGITS) for weight in model.coefficients
    ]
    terms = (F.col("inputs")[i] * weight for i, weight in enumerate(weights))
    return sum(terms, F.lit(round(model.intercept, _COEFFICIENT_DIGITS)))
