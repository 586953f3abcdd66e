"""Tests for the ML models, using holdout accuracy and synthetic patterns."""

from datetime import date
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from tablewatch.models.behaviour import FEATURE_COLUMNS, cluster_tables
from tablewatch.models.design import recommend_designs
from tablewatch.models.outliers import score_observations
from tablewatch.models.vacuum import vacuum_risk
from tablewatch.queries import models, models_sql
from tablewatch.queries.inputs import load
from tablewatch.schemas import NAME_COLUMNS
from tests.builders import make_log_df, named, observation
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb


def test_vacuum_predictions_beat_constant_baseline_on_holdout_week(
    spark, large_sample_dir
):
    predictions = models.predict_vacuum_need(spark, large_sample_dir)
    assert_matches_sql(
        predictions.drop("probability"),
        connect_duckdb(large_sample_dir),
        models_sql.VACUUM_OUTCOMES,
    )
    outcomes = predictions.toPandas()
    labels = outcomes.needed_vacuum.to_numpy()
    probabilities = outcomes.probability.to_numpy()
    roc_auc = (
        np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1
    ) / 2
    assert roc_auc >= 0.87
    assert np.mean((probabilities - labels) ** 2) < labels.var()


def test_vacuum_predictions_are_deterministic_and_ignore_future_data(spark, sample_dir):
    log = load(spark, sample_dir, "stats_log")
    cutoff = date(2025, 4, 22)
    truncated_log = log.where("observed_at < TIMESTAMP_NTZ '2025-04-23'").repartition(3)
    assert set(vacuum_risk(log, cutoff).collect()) == set(
        vacuum_risk(truncated_log, cutoff).collect()
    )


def test_models_handle_edge_case_data(spark, awkward_dir):
    conn = connect_duckdb(awkward_dir)
    predictions = models.predict_vacuum_need(spark, awkward_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        predictions.drop("probability"), conn, models_sql.VACUUM_OUTCOMES
    )
    clustered = models.cluster_table_behaviour(spark, awkward_dir)
    assert_matches_sql(
        clustered.where("cluster_no BETWEEN 0 AND 4").drop("cluster_no"),
        conn,
        models_sql.TABLE_FEATURES,
    )


def test_vacuum_risk_handles_perfect_separation(spark):
    rows = [observation("calm", 24 * day, unsorted=Decimal(1)) for day in range(31)]
    rows += [
        observation("restless", 24 * day, unsorted=Decimal(19 + day % 2))
        for day in range(31)
    ]
    risks = dict(
        vacuum_risk(make_log_df(spark, rows), date(2025, 4, 8))
        .select("table_name", "probability")
        .collect()
    )
    assert risks == pytest.approx({"calm": 0, "restless": 1}, abs=0.01)


def test_vacuum_risk_defaults_to_one_half_without_training_data(spark):
    log = make_log_df(spark, [observation("a", 1, unsorted=Decimal(5))])
    assert vacuum_risk(log, date(2025, 3, 9)).first().probability == 0.5


def test_clusters_are_compact_and_tables_are_assigned_to_nearest_centroid(
    spark, large_sample_dir
):
    clustered = models.cluster_table_behaviour(spark, large_sample_dir)
    assert_matches_sql(
        clustered.drop("cluster_no"),
        connect_duckdb(large_sample_dir),
        models_sql.TABLE_FEATURES,
    )
    tables = clustered.toPandas()
    scaled_features = tables[list(FEATURE_COLUMNS)].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    centroids = scaled_features.groupby(tables.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert np.mean(distances.argmin(axis=1) == tables.cluster_no) >= 0.97
    assert (
        distances[tables.index, tables.cluster_no].sum()
        <= 0.55 * (scaled_features**2).to_numpy().sum()
    )


def test_tables_with_identical_features_share_a_cluster(spark):
    clustered = cluster_tables(make_log_df(spark, [named("a"), named(None)]))
    assert_same_rows(
        clustered.select(*FEATURE_COLUMNS, "cluster_no"), [(0.0, 0.0, 0.0, 0.0, 0)] * 2
    )


@pytest.mark.usefixtures("either_route")
def test_injected_outliers_get_highest_scores(spark):
    rng = Random(1)
    rows = [named(None), observation("once", 0, size_mb=5)]
    for day in range(80):
        base_value = rng.randrange(1000, 3000)
        # Day 40 is a multivariate outlier: size and row count are each in range but break their usual correlation.
        size, count = (2800, 1100) if day == 40 else (base_value, base_value)
        rows.append(
            observation(
                "swings",
                24 * day,
                size_mb=size,
                tbl_rows=None if day == 7 else 1000 * count,
            )
        )
        unsorted = Decimal(60 if day == 9 else 2)
        rows.append(
            observation(
                "grows", 24 * day, size_mb=round(100 * 1.05**day), unsorted=unsorted
            )
        )
    scored = (
        score_observations(make_log_df(spark, rows))
        .orderBy("score", ascending=False)
        .collect()
    )
    assert len(scored) == len(rows)
    assert [(row.table_name, row.batch_id // 24) for row in scored[:2]] == [
        ("grows", 9),
        ("swings", 40),
    ]
    assert scored[0].main_measure == "unsorted"
    assert scored[1].score > 2 * scored[2].score and scored[-1].score == 0


def test_every_observation_gets_a_finite_score(spark, awkward_dir):
    scored = models.score_unusual_observations(spark, awkward_dir)
    key_columns = [*NAME_COLUMNS, "batch_id", "observed_at"]
    assert_same_rows(
        scored.select(key_columns),
        load(spark, awkward_dir, "stats_log").select(key_columns),
    )
    assert np.isfinite(scored.toPandas().score).all()


def test_design_recommendations_use_profile_and_history(spark):
    skewed = {"size_mb": 500, "diststyle": "KEY(country)", "skew_rows": Decimal(9)}
    profiles = [
        named("tiny", size_mb=2, diststyle="KEY(id)"),
        named("growing", size_mb=8, diststyle="ALL"),
        named(
            "balanced",
            size_mb=500,
            diststyle="KEY(id)",
            skew_rows=Decimal(1),
            sortkey1="day",
        ),
        named("skewed", **skewed),
        named("was_better", **skewed),
    ]
    log = [observation("growing", 24 * day, size_mb=day) for day in range(8)]
    earlier_design = {
        "diststyle": "AUTO(KEY(id))",
        "skew_rows": Decimal(1),
        "sortkey1": "AUTO(SORTKEY(at))",
    }
    log.append(observation("was_better", 0, **earlier_design))
    recommendations = recommend_designs(
        make_log_df(spark, profiles).selectExpr("0 AS spec_id", "*"),
        make_log_df(spark, log),
    )
    expected = [
        ("tiny", "ALL", None, "none"),
        ("growing", "EVEN", "AUTO(SORTKEY)", "snappy"),
        ("balanced", "KEY(id)", "day", "zstd"),
        ("skewed", "EVEN", "AUTO(SORTKEY)", "zstd"),
        ("was_better", "KEY(id)", "at", "zstd"),
    ]
    actual = recommendations.select(
        "table_name",
        "recommended_diststyle",
        "recommended_sortkey",
        "recommended_codec",
    )
    assert_same_rows(actual, expected)


def test_every_registered_table_gets_one_recommendation(spark, awkward_dir):
    recommendations = models.recommend_table_design(spark, awkward_dir)
    assert recommendations.where(
        "recommended_diststyle IS NULL OR recommended_codec IS NULL"
    ).isEmpty()
    assert_same_rows(
        recommendations.select("spec_id"),
        load(spark, awkward_dir, "table_specs").select("spec_id"),
    )


@pytest.mark.parametrize(
    "query",
    [
        models.predict_vacuum_need,
        models.cluster_table_behaviour,
        models.score_unusual_observations,
        models.recommend_table_design,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("days", "spikes"), [(8, {3}), (8, {7}), (60, set(range(4, 60, 7)))]
)
def test_scores_are_robust_to_outlier_masking(spark, days, spikes):
    rng = Random(days)
    sizes = [
        rng.randrange(900, 1100) * (1000 if day in spikes else 1) for day in range(days)
    ]
    log = make_log_df(
        spark,
        [observation("a", 24 * day, size_mb=size) for day, size in enumerate(sizes)],
    )
    for row in score_observations(log).collect():
        assert row.score > 50 if row.batch_id // 24 in spikes else row.score < 3


def test_recommendations_use_change_frequency_and_do_not_treat_tables_without_files_as_small(
    spark,
):
    sizes = {"flips": 900, "logged": 0, "new": 0}
    profiles = [
        named(name, size_mb=size, diststyle="ALL") for name, size in sizes.items()
    ]
    log = [
        observation("flips", 24 * day, size_mb=500 + 400 * (day % 2))
        for day in range(20)
    ]
    log += [observation("logged", 24 * day, size_mb=3000) for day in range(20)]
    recommendations = recommend_designs(
        make_log_df(spark, profiles).selectExpr("0 AS spec_id", "*"),
        make_log_df(spark, log),
    )
    expected = [
        ("flips", 900, "files", "EVEN", "changes_often"),
        ("logged", 3000, "log", "EVEN", "changes_rarely"),
        ("new", None, "unknown", "EVEN", "changes_unknown"),
    ]
    actual = recommendations.select(
        "table_name", "size_mb", "size_source", "recommended_diststyle", "codec_reason"
    )
    assert_same_rows(actual, expected)
