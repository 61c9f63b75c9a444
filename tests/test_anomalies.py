"""Tests for isolation forest scoring, thresholding, explanations and model persistence."""

import math
import tracemalloc
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import assert_same_rows, to_spark_df, collect_tuples
from transfer_atlas.models import anomalies
from transfer_atlas.models.anomalies import ESTIMATED_FEATURES, OBSERVED_FEATURES
from transfer_atlas.operators.monthly import MONTHLY_KEY
from transfer_atlas.plans.training import load_anomaly_model, save_anomaly_model
from transfer_atlas.queries import anomalies as queries
from transfer_atlas.sources.outputs import ANOMALIES, ANOMALY_METRICS, OutputFolder

KEY = list(MONTHLY_KEY)
FEATURES = list(ESTIMATED_FEATURES)
FEATURE_COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def saved(spark):
    return OutputFolder(spark)


@pytest.fixture(scope="module")
def months(spark, panel_dir, saved):
    return queries.monthly_anomalies(spark, panel_dir, saved.root).toPandas()


@pytest.fixture(scope="module")
def cloud(spark):
    """Gaussian samples where each of the first three rows is an outlier in one feature."""
    values = np.random.default_rng(0).normal(size=(2448, 3))
    values[:3] = np.diag([9.0, -9.0, 9.0])
    return to_spark_df(
        spark,
        pd.DataFrame(values, columns=FEATURE_COLUMNS).assign(id=range(len(values))),
    )


@pytest.fixture(scope="module")
def fitted(cloud):
    return anomalies.detect_anomalies(cloud, ["id"], FEATURE_COLUMNS)


def assert_scores_match_reference(scored, features, min_correlation):
    points = brute_force.standardise(scored[list(features)])
    is_flagged = scored["anomaly_flag"] == -1
    assert is_flagged.equals(scored["anomaly_score"] < 0)
    max_flagged = math.ceil(0.03 * (len(scored) - 1))
    tie_count = (scored["anomaly_score"] == 0).sum()
    assert max_flagged - tie_count <= is_flagged.sum() <= max_flagged
    distances = np.linalg.norm(points, axis=1)
    assert distances[is_flagged].mean() > distances[~is_flagged].mean()
    reference_scores = brute_force.isolation_scores(points, points)
    assert (
        brute_force.rank_correlation(scored["anomaly_score"], reference_scores)
        >= min_correlation
    )


def test_estimated_month_scores_match_reference_forest(months):
    assert_scores_match_reference(months, FEATURES, 0.9)
    assert months.fillna(0).groupby(FEATURES)["anomaly_score"].nunique().max() == 1


def test_observed_month_scores_match_reference_forest(spark, tiny_dir):
    assert_scores_match_reference(
        queries.observed_anomalies(spark, tiny_dir).toPandas(), OBSERVED_FEATURES, 0.85
    )


def test_saves_anomalies_sorted_by_score_with_metrics(months, saved):
    flagged_scores = months["anomaly_score"][months["anomaly_flag"] == -1]
    assert pq.read_table(saved.location(ANOMALIES))[
        "anomaly_score"
    ].to_pylist() == sorted(flagged_scores)
    flagged_pct = round(100 * len(flagged_scores) / len(months), 2)
    metrics = collect_tuples(saved.read(ANOMALY_METRICS))
    assert metrics == [
        ("isolation_forest", len(months), len(flagged_scores), flagged_pct)
    ]


def test_lists_flagged_months_and_ranks_territory_names_for_year(
    spark, panel_dir, months
):
    flagged = months.query("anomaly_flag == -1 and year == 2023")
    actual = queries.flagged_months(spark, panel_dir).toPandas().sort_values("position")
    assert actual["position"].tolist() == list(range(1, len(flagged) + 1))
    expected = flagged.sort_values(["anomaly_score", *KEY])
    assert actual[KEY].values.tolist() == expected[KEY].values.tolist()

    stats_by_name = (
        flagged.groupby("territory_name")["gap"].agg(["size", "mean"]).reset_index()
    )
    expected_ranking = stats_by_name.sort_values(["size", "mean"], ascending=False)[:20]
    ranking = (
        queries.anomaly_ranking(spark, panel_dir).toPandas().sort_values("position")
    )
    assert (
        ranking["territory_name"].tolist()
        == expected_ranking["territory_name"].tolist()
    )
    assert ranking["avg_gap"].tolist() == pytest.approx(
        expected_ranking["mean"].tolist(), nan_ok=True
    )


def test_metrics_and_explanation_queries_cover_flagged_months(
    spark, panel_dir, months, saved
):
    assert_same_rows(
        queries.anomaly_metrics(spark, panel_dir), saved.read(ANOMALY_METRICS)
    )
    explanations = queries.anomaly_explanations(spark, panel_dir).toPandas()
    feature_values = months.query("anomaly_flag == -1").melt(KEY, FEATURES, "feature")
    assert (
        len(explanations)
        == len(feature_values)
        == len(explanations.merge(feature_values))
        > 0
    )
    medians = months[FEATURES].fillna(0).median()
    assert explanations["typical_value"].tolist() == pytest.approx(
        medians[explanations["feature"]].tolist()
    )
    for _, month in explanations.sort_values("position").groupby(KEY):
        assert (
            month["contribution"].is_monotonic_decreasing
            and month["contribution"].sum() > 0
        )


def test_scores_latest_year_with_model_trained_on_earlier_years(
    spark, panel_dir, months
):
    scored = queries.anomaly_scoring_saved_model(spark, panel_dir).toPandas()
    latest = scored.merge(months[KEY + FEATURES]).fillna(0)
    train = months.query("year < 2023")[FEATURES].fillna(0)
    assert len(latest) == len(scored) == len(months) - len(train)
    reference_scores = brute_force.isolation_scores(
        train.to_numpy(), latest[FEATURES].to_numpy()
    )
    assert (
        brute_force.rank_correlation(latest["anomaly_score"], reference_scores) >= 0.9
    )


def test_flags_three_percent_when_scores_are_distinct(fitted):
    flagged_ids = [row.id for row in anomalies.filter_flagged(fitted[0]).collect()]
    assert len(flagged_ids) == 74
    assert {0, 1, 2} <= set(flagged_ids)


def test_scores_are_independent_of_partitioning(cloud, fitted):
    assert_same_rows(
        anomalies.detect_anomalies(cloud.repartition(5), ["id"], FEATURE_COLUMNS)[0],
        fitted[0],
    )


def test_scores_match_leaf_path_lengths(fitted):
    forest = fitted[1].forest
    boundary_points = np.nan_to_num(forest.highs[:100], posinf=50)
    points = np.vstack(
        [np.random.default_rng(1).normal(size=(200, 3)), boundary_points]
    )[:, None]
    in_leaf = ((forest.lows < points) & (points <= forest.highs)).all(axis=2)
    assert (in_leaf.sum(axis=1) == 100).all()
    expected = -(2 ** (-(in_leaf @ forest.path_lengths) / 100 / 10.2447709))
    assert forest.score_points(points[:, 0]) == pytest.approx(expected)


def test_reloaded_model_reproduces_scores_on_subset(cloud, fitted, outputs):
    scored, model = fitted
    save_anomaly_model(model, outputs)
    rescored = load_anomaly_model(outputs).score(cloud.filter("id < 500"))
    assert_same_rows(rescored, scored.filter("id < 500"))


def test_explanations_match_shapley_values_and_identify_outlier_feature(cloud, fitted):
    scored, model = fitted
    explanations = (
        anomalies.explain(scored, model, ["id"], FEATURE_COLUMNS)
        .toPandas()
        .sort_values(["id", "feature"])
    )
    assert len(explanations) == 74 * len(FEATURE_COLUMNS)
    top_features = explanations.query("id < 3 and position == 1")[
        ["feature", "direction"]
    ].values.tolist()
    assert top_features == [["a", "high"], ["b", "low"], ["c", "high"]]

    def score(values):
        return model.forest.score_points(np.array([model.scaler.locate(values)]))[0]

    explanation = explanations[-3:]
    shapley_values = np.zeros(3)
    assert explanation["typical_value"].tolist() == pytest.approx(
        cloud.toPandas()[FEATURE_COLUMNS].median().tolist()
    )
    for order in permutations(range(3)):
        values = explanation["typical_value"].tolist()
        for feature_index in order:
            previous_score, values[feature_index] = (
                score(values),
                explanation["value"].iloc[feature_index],
            )
            shapley_values[feature_index] += (previous_score - score(values)) / 6
    assert explanation["contribution"].to_numpy() == pytest.approx(shapley_values)


@pytest.mark.parametrize("rows", [0, 1, 300])
def test_identical_rows_are_not_flagged(spark, rows):
    constant_df = spark.range(rows).selectExpr(
        "id", "1d AS a", "double(NULL) AS b", "0 AS c"
    )
    scored, _ = anomalies.detect_anomalies(constant_df, ["id"], FEATURE_COLUMNS)
    metrics = collect_tuples(anomalies.compute_detection_metrics(scored))
    assert metrics == [("isolation_forest", rows, 0, 0.0 if rows else None)]


def test_batch_scoring_limits_peak_memory(cloud):
    forest = anomalies.detect_anomalies(cloud, ["id"], FEATURE_COLUMNS)[1].forest
    points = np.random.default_rng(1).normal(size=(20_001, 3))
    individual_scores = [forest.score_points(point[None])[0] for point in points[::100]]
    tracemalloc.start()
    try:
        scores = forest.score_points(points)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scores[::100].tolist() == individual_scores
    assert peak_bytes < 200 * len(points)
