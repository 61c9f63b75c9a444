"""Anomaly detection on territory-months, for both estimates and observed transactions.

``year=None`` selects the latest year. The model and its threshold are fitted on all years
regardless of ``year``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from transfer_atlas.models import anomalies
from transfer_atlas.models.anomalies import (
    ESTIMATED_FEATURES,
    OBSERVED_FEATURES,
    PREDICTION_COLUMNS,
)
from transfer_atlas.models.scaling import standardise
from transfer_atlas.operators.annual import annual_figures, annual_table, resolve_year
from transfer_atlas.operators.charts import get_most_anomalous_territories
from transfer_atlas.operators.monthly import (
    MONTHLY_KEY,
    build_monthly_table,
    filter_recent_years,
)
from transfer_atlas.operators.ordering import with_position
from transfer_atlas.operators.transactions import OBSERVED_KEY, observed_monthly
from transfer_atlas.plans.publish import invalidate_model_fields
from transfer_atlas.plans.training import run_anomaly_detection, score_latest_year
from transfer_atlas.runtime import materialize
from transfer_atlas.sources.inputs import INDICATORS, PAYMENTS, WITHDRAWALS
from transfer_atlas.sources.outputs import (
    ANOMALY_METRICS,
    OBSERVED_ANOMALIES,
    OutputFolder,
)


def _load_monthly(
    spark: SparkSession, data_dir: str, with_growth: bool = False
) -> DataFrame:
    """Build the monthly table, materializing only its annual input so it is cheap to recompute.

    Growth is not a model feature, and omitting it lets the scan skip all but the recent years.
    """
    build_annual = annual_table if with_growth else annual_figures
    return build_monthly_table(
        materialize(filter_recent_years(build_annual(INDICATORS.read(spark, data_dir))))
    )


def _detect_anomalies_in_year(monthly: DataFrame, year: int | None) -> DataFrame:
    scored, _ = anomalies.detect_anomalies(monthly, MONTHLY_KEY, ESTIMATED_FEATURES)
    return anomalies.filter_flagged(scored).filter(
        col("year") == resolve_year(monthly, year)
    )


def anomaly_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five monthly features as z-scores, treating nulls as 0.

    This is the isolation forest's input. Means and standard deviations cover all years.
    """
    return standardise(_load_monthly(spark, data_dir), MONTHLY_KEY, ESTIMATED_FEATURES)


def monthly_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every territory-month with an isolation forest and save the most anomalous 3%.

    The score is relative to the threshold, so it is negative exactly when ``anomaly_flag`` is -1.
    Returns all months, and saves the flagged ones and the metrics record.
    """
    outputs = OutputFolder(spark, output_dir)
    invalidate_model_fields(outputs)
    scored = run_anomaly_detection(
        _load_monthly(spark, data_dir, with_growth=True), outputs
    )
    return scored.select(*MONTHLY_KEY, *ESTIMATED_FEATURES, *PREDICTION_COLUMNS)


def anomaly_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the flagged months and return the analysed and flagged row counts.

    The anomaly rate is below 3% only when scores tie at the threshold.
    """
    outputs = OutputFolder(spark, output_dir)
    monthly_anomalies(spark, data_dir, outputs.root)
    return outputs.read(ANOMALY_METRICS)


def flagged_months(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return a year's flagged months with all their metrics, most anomalous first.

    The result is a review queue for inspectors, with ``position`` as the review order.
    """
    flagged = _detect_anomalies_in_year(
        _load_monthly(spark, data_dir, with_growth=True), year
    )
    return with_position(flagged, ["anomaly_score", *MONTHLY_KEY])


def anomaly_ranking(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the top 20 territory names by number of flagged months in a year.

    Each row includes the mean gap and rate of those months. Ties are broken by larger mean gap.
    """
    return get_most_anomalous_territories(
        _detect_anomalies_in_year(_load_monthly(spark, data_dir), year)
    )


def anomaly_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each flagged month's five features by their contribution to its anomaly score.

    A score alone does not tell an inspector what to check. Each row compares a feature's value with
    its median and gives its share of the score difference between this month and a typical one.
    """
    scored, model = anomalies.detect_anomalies(
        _load_monthly(spark, data_dir), MONTHLY_KEY, ESTIMATED_FEATURES
    )
    return anomalies.explain(scored, model, MONTHLY_KEY, ESTIMATED_FEATURES)


def anomaly_scoring_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on earlier years, save the model, then reload it to score the latest year.

    Refitting always flags 3%, whereas reusing the saved model and threshold can reveal a year that
    is anomalous overall. Returns no rows if there are no earlier years.
    """
    scored = score_latest_year(
        _load_monthly(spark, data_dir), OutputFolder(spark, output_dir)
    )
    return scored.select(*MONTHLY_KEY, *PREDICTION_COLUMNS)


def observed_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the observed months, which can reveal real outages, and save the flagged ones.

    Uses the same method and 3% threshold as for the estimates, which by construction contain no
    outages.
    """
    feeds = PAYMENTS.read(spark, data_dir), WITHDRAWALS.read(spark, data_dir)
    observed = materialize(observed_monthly(*feeds))
    scored, _ = anomalies.detect_anomalies(observed, OBSERVED_KEY, OBSERVED_FEATURES)
    OutputFolder(spark, output_dir).save(
        OBSERVED_ANOMALIES, anomalies.filter_flagged(scored)
    )
    return scored.select(*OBSERVED_KEY, *OBSERVED_FEATURES, *PREDICTION_COLUMNS)
