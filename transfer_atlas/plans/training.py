"""The three model training jobs. Each writes a results table and a JSON metrics record."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from transfer_atlas.models import anomalies, forecast
from transfer_atlas.models.anomalies import ESTIMATED_FEATURES, AnomalyModel
from transfer_atlas.models.segmentation import FeatureSpace, Segmentation
from transfer_atlas.operators.monthly import MONTHLY_KEY
from transfer_atlas.runtime import run_concurrently, materialize
from transfer_atlas.settings import Settings
from transfer_atlas.sources.outputs import (
    ANNUAL,
    ANOMALIES,
    ANOMALY_METRICS,
    ANOMALY_MODEL,
    CLUSTER_METRICS,
    CLUSTERS,
    FORECAST_METRICS,
    MONTHLY,
    PREDICTIONS,
    Dataset,
    OutputFolder,
)


def run_forecast(
    annual: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Train on earlier years, predict the latest year and return the saved predictions."""
    examples = materialize(forecast.build_lagged_examples(annual))
    predictions = outputs.save(
        PREDICTIONS, forecast.predict_year(examples, settings.forecast)
    )
    outputs.save(FORECAST_METRICS, forecast.compute_prediction_metrics(predictions))
    return predictions


def run_segmentation(
    feature_space: FeatureSpace, outputs: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Cluster the latest year's territories and return the saved cluster assignments."""
    segmentation = Segmentation.fit(feature_space, settings.clusters)
    clusters = outputs.save(CLUSTERS, segmentation.labelled())
    outputs.save(CLUSTER_METRICS, segmentation.metrics(clusters))
    return clusters


def run_anomaly_detection(
    monthly: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Save the flagged territory-months, most anomalous first, and return all scored rows."""
    scored, _ = anomalies.detect_anomalies(
        monthly, MONTHLY_KEY, ESTIMATED_FEATURES, settings.anomalies
    )
    sorted_anomalies = anomalies.filter_flagged(scored).orderBy(
        "anomaly_score", *MONTHLY_KEY
    )
    run_concurrently(
        outputs.spark,
        lambda: outputs.save(ANOMALIES, sorted_anomalies),
        lambda: outputs.save(
            ANOMALY_METRICS, anomalies.compute_detection_metrics(scored)
        ),
    )
    return scored


def refit_models(outputs: OutputFolder, settings: Settings = Settings()) -> None:
    """Run the three model jobs concurrently, using only the saved annual and monthly tables."""
    annual = outputs.read_complete(ANNUAL)
    monthly = outputs.read_complete(MONTHLY)
    run_concurrently(
        outputs.spark,
        lambda: run_forecast(annual, outputs, settings),
        lambda: run_segmentation(FeatureSpace.of(annual, monthly), outputs, settings),
        lambda: run_anomaly_detection(monthly, outputs, settings),
    )


def build_model_report(outputs: OutputFolder) -> DataFrame:
    """Summarise each model job's saved outputs in one row: rows used, rows saved and key metric."""

    def count_rows(df: DataFrame) -> Column:
        return df.agg(count("*")).scalar()

    def summarise_job(
        name: str,
        metrics: Dataset,
        input_df: DataFrame,
        results: Dataset,
        score_col: str,
    ) -> DataFrame:
        return outputs.read(metrics).select(
            lit(name).alias("job"),
            col(metrics.columns[0]).alias("algorithm"),
            count_rows(input_df).alias("rows_used"),
            count_rows(outputs.read(results)).alias("rows_saved"),
            col(score_col).alias("score"),
        )

    examples = forecast.build_lagged_examples(outputs.read(ANNUAL))
    monthly = outputs.read(MONTHLY)
    job_summaries = [
        summarise_job("regression", FORECAST_METRICS, examples, PREDICTIONS, "r2"),
        summarise_job(
            "clustering",
            CLUSTER_METRICS,
            outputs.read(CLUSTERS),
            CLUSTERS,
            "silhouette_score",
        ),
        summarise_job(
            "anomaly_detection", ANOMALY_METRICS, monthly, ANOMALIES, "anomaly_rate_pct"
        ),
    ]
    return reduce(DataFrame.unionByName, job_summaries)


def save_anomaly_model(model: AnomalyModel, outputs: OutputFolder) -> None:
    """Save the model, its scaling and its threshold as plain Parquet so any tool can inspect it."""
    model_df = outputs.spark.createDataFrame(pa.Table.from_pylist([model.to_record()]))
    outputs.save(ANOMALY_MODEL, model_df)


def load_anomaly_model(outputs: OutputFolder) -> AnomalyModel:
    """Load the model written by ``save_anomaly_model``."""
    return AnomalyModel.from_record(outputs.read(ANOMALY_MODEL).first())


def score_latest_year(
    monthly: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Train on earlier years, save the model, then reload it to score the latest year."""
    latest_year = lit(monthly.agg(F.max("year")).first()[0])
    train_df = monthly.filter(col("year") < latest_year)
    scored, model = anomalies.detect_anomalies(
        train_df, MONTHLY_KEY, ESTIMATED_FEATURES, settings.anomalies
    )
    if model is None:
        return scored
    save_anomaly_model(model, outputs)
    return load_anomaly_model(outputs).score(monthly.filter(col("year") == latest_year))
