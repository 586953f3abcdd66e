"""Forecast storage with linear regression. Each fit is an aggregate over one data point per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.reports.growth import compute_daily_max
from tablewatch.schemas import NAME_COLUMNS

# Below this many MiB per day a database is treated as not growing.
_MIN_GROWTH = 0.001


def forecast_sizes(
    log: DataFrame, horizon_days: int = 30, min_days: int = 7
) -> DataFrame:
    """Fit each table's least-squares daily growth and forecast its size ``horizon_days`` after its last observation."""
    day = F.unix_date("day")
    slope = F.regr_slope("size_mb", day)
    # Extrapolate from the mean; an intercept at the Unix epoch would lose precision.
    forecast = F.avg("size_mb") + slope * (F.max(day) + horizon_days - F.avg(day))
    return (
        compute_daily_max(log, "size_mb")
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.count("*").alias("day_count"),
            F.max("day").alias("last_day"),
            slope.alias("slope_mb_per_day"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_mb"),
        )
        .filter(F.col("day_count") >= min_days)
    )


def forecast_capacity(log: DataFrame, min_days: int = 7) -> DataFrame:
    """Forecast the days until each database is full at its current growth rate.

    Capacity is inferred from the latest day's usage percentages.
    """
    usage = (
        compute_daily_max(log, "size_mb", "pct_used")
        .groupBy("database_name", "day")
        .agg(
            F.sum("size_mb").alias("used_mb"),
            F.sum("pct_used").cast("double").alias("used_percent"),
        )
    )
    trends = usage.groupBy("database_name").agg(
        F.count("*").alias("days"),
        F.max("day").alias("last_day"),
        F.max_by("used_mb", "day").alias("used_mb"),
        F.max_by(F.try_divide(F.col("used_mb") * 100.0, "used_percent"), "day").alias(
            "capacity_mb"
        ),
        F.regr_slope("used_mb", F.unix_date("day")).alias("slope_mb_per_day"),
    )
    slope = F.col("slope_mb_per_day")
    free_mb = F.col("capacity_mb") - F.col("used_mb")
    days_until_full = F.when(
        free_mb.isNotNull() & (slope > _MIN_GROWTH),
        F.greatest(free_mb / slope, F.lit(0.0)),
    )
    return (
        trends.filter(F.col("days") >= min_days)
        .drop("days")
        .withColumn("days_until_full", days_until_full)
    )
