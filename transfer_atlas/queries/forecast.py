"""Transfer forecast features, predictions and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_atlas.models import forecast
from transfer_atlas.operators.charts import get_largest_errors
from transfer_atlas.plans.publish import invalidate_model_fields
from transfer_atlas.plans.training import run_forecast
from transfer_atlas.queries.tables import annual_metrics
from transfer_atlas.runtime import materialize
from transfer_atlas.sources.outputs import (
    FORECAST_METRICS,
    NEXT_YEAR_FORECAST,
    OutputFolder,
)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(forecast.build_lagged_examples(annual_metrics(spark, data_dir)))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lagged feature table, with the latest year held out as the test set.

    Each row includes its territory's values lagged by one and two rows. Rows with any null are
    dropped, as are each territory's first two rows.
    """
    return forecast.with_train_test_split(_load_examples(spark, data_dir))


def naive_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly errors of the naive baseline, which predicts the previous transfer.

    It is evaluated on the same rows as the random forest, so the two are directly comparable.
    """
    return forecast.naive_backtest(
        forecast.build_lagged_examples(annual_metrics(spark, data_dir))
    )


def transfer_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save random forest predictions of each territory's transfer for the latest year.

    The model is trained on earlier years only, so the errors are out-of-sample. Also saves the
    metrics record. Returns no rows if there are no earlier years.
    """
    outputs = OutputFolder(spark, output_dir)
    invalidate_model_fields(outputs)
    return run_forecast(annual_metrics(spark, data_dir), outputs)


def forecast_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the forecast and return its R-squared, mean absolute error and test row count.

    Metrics are computed from the saved predictions, which are rounded to the cent. R-squared is
    negative if the model performs worse than predicting the test year's mean.
    """
    outputs = OutputFolder(spark, output_dir)
    transfer_forecast(spark, data_dir, outputs.root)
    return outputs.read(FORECAST_METRICS)


def top_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 territories with the largest forecast errors.

    A large error indicates either a break from the territory's historical pattern or bad data.
    """
    return get_largest_errors(forecast.predict_year(_load_examples(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on each of the last three years.

    Shows whether the latest year's score is representative. A separate model is trained for each
    year and compared with two baselines: the previous transfer and the historical mean.
    """
    return forecast.backtest(_load_examples(spark, data_dir))


def forecast_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast model's feature importances.

    Each row gives a feature's share of the error reduction across splits and its correlation with
    the target. When several features yield the same split, it is attributed to the first.
    """
    return forecast.compute_feature_importance(_load_examples(spark, data_dir))


def future_transfer_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each territory's forecast for the year after the last published one.

    The model is trained on all years. Only territories with complete data in the latest year are
    included, and no prediction exceeds the largest historical transfer.
    """
    predictions = forecast.predict_next_year(
        materialize(annual_metrics(spark, data_dir))
    )
    return OutputFolder(spark, output_dir).save(NEXT_YEAR_FORECAST, predictions)
