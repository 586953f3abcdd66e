"""Forecasts, predictions and recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablewatch.models.behaviour import cluster_tables
from tablewatch.models.design import recommend_designs
from tablewatch.models.forecast import forecast_capacity, forecast_sizes
from tablewatch.models.outliers import score_observations
from tablewatch.models.vacuum import backtest_vacuum_risk
from tablewatch.profiling.batch import profile_registered_tables
from tablewatch.queries.inputs import load

TRAINED_THROUGH = date(2025, 4, 22)


def forecast_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each table's growth trend and forecast its size 30 days ahead."""
    return forecast_sizes(load(spark, data_dir, "stats_log"))


def forecast_database_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of days until each database reaches its storage capacity."""
    return forecast_capacity(load(spark, data_dir, "stats_log"))


def predict_vacuum_need(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINED_THROUGH
) -> DataFrame:
    """Return each table's probability of needing a vacuum in the week after ``cutoff``, with the actual outcome."""
    return backtest_vacuum_risk(load(spark, data_dir, "stats_log"), cutoff)


def cluster_table_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into five clusters by size, unsorted percentage, statistics staleness and rebuild count."""
    return cluster_tables(load(spark, data_dir, "stats_log"))


def score_unusual_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score for each observation, relative to its table's baseline."""
    return score_observations(load(spark, data_dir, "stats_log"))


def recommend_table_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a distribution style, sort key and codec for each registered table, with reasons."""
    profiles_df = profile_registered_tables(
        load(spark, data_dir, "table_specs"), load(spark, data_dir, "data_files")
    )
    return recommend_designs(profiles_df, load(spark, data_dir, "stats_log"))
