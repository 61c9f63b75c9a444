"""Tests for the regression forest and forecast pipeline, evaluated on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tests import panel
from tests.brute_force import rank_correlation, regression_forest
from tests.support import (
    SMALL_FOREST,
    assert_same_rows,
    run_reference_sql,
    to_spark_df,
    collect_tuples,
)
from transfer_atlas.models import bagging, forecast
from transfer_atlas.models.regression_forest import RegressionForest, build_training_set
from transfer_atlas.operators.annual import ANNUAL_KEY
from transfer_atlas.operators.charts import get_largest_errors
from transfer_atlas.queries import forecast as queries
from transfer_atlas.queries.tables import annual_metrics
from transfer_atlas.runtime import materialize
from transfer_atlas.settings import ForecastSettings
from transfer_atlas.sources.outputs import FORECAST_METRICS, PREDICTIONS, OutputFolder

FEATURES = list(forecast.FEATURES)


@pytest.fixture(scope="module")
def features(panel_dir):
    return run_reference_sql("forecast_features", panel_dir).to_pandas()


@pytest.fixture(scope="module")
def examples(spark, panel_dir):
    return materialize(forecast.build_lagged_examples(annual_metrics(spark, panel_dir)))


@pytest.fixture(scope="module")
def saved(spark, panel_dir):
    outputs = OutputFolder(spark)
    queries.transfer_forecast(spark, panel_dir, outputs.root)
    return outputs


def test_holdout_predictions_meet_accuracy_baselines(saved, features):
    predictions = saved.read(PREDICTIONS).toPandas()
    train, test = (features[features["split"] == split] for split in ("train", "test"))
    assert len(predictions) == len(test) == len(predictions.merge(test))
    assert (
        predictions["predicted"]
        .between(train["target"].min(), train["target"].max())
        .all()
    )
    errors = (predictions["predicted"] - predictions["target"]).abs()
    assert predictions["absolute_error"].tolist() == pytest.approx(
        errors.tolist(), abs=0.005
    )
    assert errors.mean() < (test["target"] - train["target"].mean()).abs().mean()
    naive_correlation = rank_correlation(test["lag_value_1"], test["target"])
    assert (
        rank_correlation(predictions["predicted"], predictions["target"])
        >= naive_correlation - 0.05
    )


def test_binned_forest_mae_is_close_to_exact_forest(saved, features):
    rows = features.sort_values(list(ANNUAL_KEY))
    values = rows[FEATURES].to_numpy()
    labels = rows["target"].to_numpy()
    is_train = (rows["split"] == "train").to_numpy()
    exact_predictions, _ = regression_forest(
        values[is_train], labels[is_train], values[~is_train]
    )
    assert (
        saved.read(FORECAST_METRICS).first().mae
        < 1.1 * np.abs(exact_predictions - labels[~is_train]).mean()
    )


def test_identical_series_get_identical_predictions(saved):
    duplicates = saved.read(PREDICTIONS).filter(
        col("territory_id").isin(*panel.DUPLICATE_SERIES_CODES)
    )
    assert collect_tuples(duplicates.groupBy("predicted").count(), "count") == [
        (len(panel.DUPLICATE_SERIES_CODES),)
    ]


def test_metrics_and_largest_errors_match_saved_predictions(saved):
    predictions = saved.read(PREDICTIONS).toPandas()
    errors = predictions["predicted"] - predictions["target"]
    metrics = saved.read(FORECAST_METRICS).first()
    assert (metrics.test_year, metrics.rows_tested) == (2023, len(predictions))
    assert metrics.mae == pytest.approx(errors.abs().mean(), abs=0.005)
    unexplained_variance_ratio = (errors**2).mean() / predictions["target"].var(ddof=0)
    assert metrics.r2 == pytest.approx(1 - unexplained_variance_ratio, abs=0.00005)
    sorted_by_error = predictions.sort_values(
        ["absolute_error", "territory_id"], ascending=[False, True]
    )
    largest_errors = collect_tuples(
        get_largest_errors(saved.read(PREDICTIONS)), "position", "territory_id"
    )
    assert largest_errors == list(
        enumerate(sorted_by_error["territory_id"][:15], start=1)
    )


def test_predictions_are_independent_of_test_targets_and_partitioning(saved, examples):
    perturbed = examples.withColumn("target", expr("if(year = 2023, -target, target)"))
    predictions = forecast.predict_year(perturbed.repartition(5))
    columns = (*ANNUAL_KEY, "predicted")
    assert_same_rows(
        predictions.select(*columns), saved.read(PREDICTIONS).select(*columns)
    )


def test_backtest_folds_train_only_on_earlier_years(spark, panel_dir, saved, features):
    folds = queries.forecast_backtest(spark, panel_dir).orderBy("test_year").collect()
    assert [fold.test_year for fold in folds] == [2020, 2021, 2023]
    for fold in folds:
        train = features[features["year"] < fold.test_year]
        test = features[features["year"] == fold.test_year]
        naive_forecast = test["lag_value_1"]
        train_mean = train["target"].mean()
        assert (fold.rows_trained, fold.rows_tested) == (len(train), len(test))
        assert fold.naive_mae == pytest.approx(
            (test["target"] - naive_forecast).abs().mean()
        )
        assert (
            fold.mae
            < fold.mean_mae
            == pytest.approx((test["target"] - train_mean).abs().mean())
        )
    assert folds[-1].mae == saved.read(FORECAST_METRICS).first().mae


def test_next_year_forecast_uses_latest_row_per_territory(spark, panel_dir):
    annual = run_reference_sql("annual_metrics", panel_dir).to_pandas()
    annual = annual.sort_values(["territory_id", "year", "territory_name"])
    for lag_column, (source_column, offset) in forecast.LAGS.items():
        annual[lag_column] = annual.groupby("territory_id")[source_column].shift(
            offset - 1
        )
    latest = (
        annual.groupby("territory_id").tail(1).query("year == 2023").assign(year=2024)
    )
    expected = latest[[*ANNUAL_KEY, *forecast.LAGS]].dropna()
    actual = queries.future_transfer_forecast(spark, panel_dir).toPandas()
    assert len(actual) == len(expected) == len(actual.merge(expected))
    assert rank_correlation(actual["predicted"], actual["lag_value_1"]) >= 0.9


def test_feature_importances_match_exact_forest(examples):
    synthetic = examples.withColumns(
        {"target": col("lag_avg_1") * 3, "lag_value_2": lit(1.0)}
    )
    ranking = forecast.compute_feature_importance(
        synthetic, SMALL_FOREST.forecast
    ).toPandas()
    train = synthetic.filter("year < 2023").toPandas().sort_values(list(ANNUAL_KEY))
    values = train[FEATURES].to_numpy()
    labels = train["target"].to_numpy()
    _, exact_importances = regression_forest(
        values, labels, values, max_depth=SMALL_FOREST.forecast.max_depth
    )
    assert ranking["feature"].tolist() == FEATURES
    assert ranking["importance"].to_numpy() == pytest.approx(
        exact_importances, abs=0.03
    )
    assert ranking["importance"].sum() == pytest.approx(1)
    assert ranking["importance"][FEATURES.index("lag_value_2")] == 0
    correlations = train[[*FEATURES, "target"]].corr()["target"][FEATURES].to_numpy()
    assert ranking["target_correlation"].to_numpy() == pytest.approx(
        correlations, nan_ok=True
    )


def test_tied_split_assigns_importance_to_first_feature(spark):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"a": rng.integers(20, size=500)})
    rows["mirrored"], rows["label"] = -rows["a"], rows["a"] ** 2 * rng.lognormal(
        0, 0.1, 500
    )
    settings = ForecastSettings(trees=2, max_depth=4)
    forest = RegressionForest.fit(
        to_spark_df(spark, rows), ["a", "mirrored"], "label", settings
    )
    assert forest.importances() == {"a": 1.0, "mirrored": 0.0}


def test_single_year_input_yields_empty_results(examples):
    single_year = examples.filter("year = 2023")
    predictions = forecast.predict_year(single_year)
    metrics = collect_tuples(forecast.compute_prediction_metrics(predictions))
    assert metrics == [("random_forest_regressor", None, None, None, 0)]
    assert forecast.backtest(single_year).isEmpty()
    assert (
        collect_tuples(forecast.compute_feature_importance(single_year), "importance")
        == [(None,)] * 6
    )


def test_forest_learns_feature_interaction_with_large_signed_values(spark):
    rng = np.random.default_rng(0)
    rows = pd.DataFrame({"a": rng.normal(size=4000) * 1e12, "b": rng.random(4000)})
    rows["label"] = np.where((rows["a"] < -5e11) & (rows["b"] > 0.5), -1e9, 1e6)
    settings = ForecastSettings(trees=20, max_depth=3)
    forest = RegressionForest.fit(
        to_spark_df(spark, rows[:3000]), ["a", "b"], "label", settings
    )
    trees = [tree for part in forest.parts for tree in part.trees]
    assert len(trees) == 20 and max(tree.depth for tree in trees) == 3
    predictions = forest.predict(
        to_spark_df(spark, rows[3000:]), "predicted"
    ).toPandas()
    mse = ((predictions["predicted"] - predictions["label"]) ** 2).mean()
    assert mse < 0.1 * predictions["label"].var()


@pytest.mark.parametrize("rows", [1, 5])
def test_constant_label_is_predicted_exactly(spark, rows):
    train = spark.range(rows).selectExpr("1d AS a", "12.34d AS label")
    forest = RegressionForest.fit(train, ["a"], "label", SMALL_FOREST.forecast)
    assert (
        collect_tuples(forest.predict(train, "predicted"), "predicted")
        == [(12.34,)] * rows
    )
    assert forest.importances() == {"a": 0.0}


def test_prediction_ranking_is_robust_to_extreme_target(spark, small_dir):
    examples = forecast.build_lagged_examples(annual_metrics(spark, small_dir))
    territory_id = examples.filter("year = 2010").agg(F.max("territory_id")).first()[0]
    target = expr(f"if(year = 2010 AND territory_id = {territory_id}, 1e15d, target)")
    predictions = forecast.predict_year(
        materialize(examples.withColumn("target", target))
    ).toPandas()
    naive_correlation = rank_correlation(
        predictions["lag_value_1"], predictions["target"]
    )
    assert (
        rank_correlation(predictions["predicted"], predictions["target"])
        >= naive_correlation - 0.05
    )


def test_training_on_large_table_uses_all_rows_and_is_deterministic(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    rows = pd.DataFrame(
        {"a": rng.lognormal(14, 2, 46_000), "b": rng.integers(20, size=46_000)}
    )
    rows["label"] = rows["a"] * (1 + rows["b"] / 20) * rng.lognormal(0, 0.1, len(rows))
    rows.loc[0, "label"] = 1e15
    train = to_spark_df(spark, rows[:45_000])
    test = to_spark_df(spark, rows[45_000:])
    forests = [
        RegressionForest.fit(df, ["a", "b"], "label", ForecastSettings(trees=16))
        for df in (train, train.orderBy(desc("a")))
    ]
    examples = build_training_set(train, 45_000, forests[0].thresholds)
    assert examples.select(spark_partition_id()).distinct().count() == 3
    assert sorted(examples.select("label").toPandas()["label"]) == sorted(
        rows["label"][:45_000]
    )

    first, second = (forest.predict(test, "predicted").toArrow() for forest in forests)
    assert_same_rows(first, second)
    assert forests[0].importances() == forests[1].importances()
    naive_correlation = rank_correlation(first["a"], first["label"])
    assert (
        rank_correlation(first["predicted"], first["label"]) >= naive_correlation - 0.05
    )


def reference_tree_predictions(values, labels, max_depth):
    """Return in-sample predictions from an exact-split tree with at least two rows per leaf."""
    splits = [
        column <= threshold for column in values.T for threshold in np.unique(column)
    ]
    splits = [left for left in splits if 2 <= left.sum() <= len(left) - 2]
    predicted = np.full(len(labels), labels.mean())
    if max_depth and splits:
        best_split = min(
            splits,
            key=lambda left: sum(
                labels[mask].var() * mask.sum() for mask in (left, ~left)
            ),
        )
        for child_mask in (best_split, ~best_split):
            predicted[child_mask] = reference_tree_predictions(
                values[child_mask], labels[child_mask], max_depth - 1
            )
    return predicted


@pytest.mark.parametrize("task_cells", [1, 20, 10_000])
def test_trees_from_aggregated_cells_match_reference_on_bootstrap_sample(
    spark, monkeypatch, task_cells
):
    monkeypatch.setattr(bagging, "TASK_CELLS", task_cells)
    rng = np.random.default_rng(3)
    rows = pd.DataFrame(rng.integers(7, size=(300, 2)), columns=["a", "b"])
    rows["label"] = (1 + rows["a"] * rows["b"]) * rng.lognormal(0, 0.3, len(rows))
    examples = materialize(to_spark_df(spark, rows).repartition(3, "label"))
    settings = ForecastSettings(trees=3, max_depth=4)
    trees = bagging.grow_trees(examples, {"a": 7, "b": 7}, len(rows), 0.0, settings)
    sharded = examples.withColumn("shard", spark_partition_id()).toPandas()
    sharded = sharded.sort_values(["shard", "b", "a", "label"])
    for tree_index, tree in enumerate(trees):
        shard_sizes = sharded.groupby("shard").size().items()
        counts = np.concatenate(
            [
                bagging.draw_bootstrap_counts(settings.seed, tree_index, *shard)
                for shard in shard_sizes
            ]
        )
        bootstrap_sample = sharded.loc[sharded.index.repeat(counts.astype(int))]
        values = bootstrap_sample[["a", "b"]].to_numpy()
        labels = bootstrap_sample["label"].to_numpy()
        actual = tree.nodes["value"][tree.reached(values.T)]
        assert actual == pytest.approx(
            reference_tree_predictions(values, labels, 4), rel=1e-12
        )


def test_rows_in_same_bin_share_partition_unless_skewed(spark):
    train = spark.range(90_000).selectExpr(
        "if(id < 80000, 0, id % 4) AS a", "id * 1d AS label"
    )
    examples = build_training_set(train, 90_000, {"a": [0.5, 1.5, 2.5]})
    bin_partitions = examples.select("_bin_a", spark_partition_id()).distinct()
    partition_counts = dict(bin_partitions.groupBy("_bin_a").count().collect())
    assert partition_counts.pop(0) > 1 and partition_counts == {1: 1, 2: 1, 3: 1}


def test_metrics_and_error_queries_match_saved_forecast(spark, panel_dir, saved):
    assert_same_rows(
        queries.forecast_metrics(spark, panel_dir), saved.read(FORECAST_METRICS)
    )
    expected = get_largest_errors(saved.read(PREDICTIONS))
    assert_same_rows(
        queries.top_forecast_errors(spark, panel_dir), expected, ordered=True
    )


def test_most_important_feature_reflects_territory_size(spark, panel_dir, features):
    actual = (
        queries.forecast_feature_importance(spark, panel_dir)
        .toPandas()
        .set_index("feature")
    )
    assert actual["importance"].min() >= 0 and actual[
        "importance"
    ].sum() == pytest.approx(1)
    assert actual["importance"].idxmax() in (
        "lag_value_1",
        "lag_value_2",
        "lag_beneficiaries_1",
    )
    correlations = features.query("split == 'train'")[[*FEATURES, "target"]].corr()[
        "target"
    ]
    assert actual["target_correlation"].to_dict() == pytest.approx(
        correlations[FEATURES].to_dict()
    )
