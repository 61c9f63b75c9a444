"""The audit scorecard: one row per territory with all of its findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from transfer_atlas.functions.bands import LOW_RISK
from transfer_atlas.functions.numeric import money_sum
from transfer_atlas.operators.annual import ANNUAL_KEY, latest_year


def scorecard(
    annual: DataFrame,
    monthly: DataFrame,
    anomalies: DataFrame,
    clusters: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    """Return the latest year's rows with gap, risk and anomaly month counts, cluster and forecast.

    Left joins retain territories that have no result from a model.
    """
    is_latest_year = col("year") == latest_year(annual)
    risk_months = count_if(col("risk_band") != LOW_RISK).alias("risk_months")
    findings = [
        monthly.filter(is_latest_year)
        .groupBy(*ANNUAL_KEY)
        .agg(money_sum("gap").alias("gap"), risk_months),
        anomalies.filter(is_latest_year)
        .groupBy(*ANNUAL_KEY)
        .agg(count("*").alias("anomaly_months")),
        clusters.select(*ANNUAL_KEY, "cluster"),
        predictions.select(*ANNUAL_KEY, "predicted", "absolute_error"),
    ]
    scorecard_df = annual.filter(is_latest_year).select(
        *ANNUAL_KEY, "total_value", "value_growth_pct"
    )
    for finding in findings:
        scorecard_df = scorecard_df.join(finding, list(ANNUAL_KEY), "left")
    return scorecard_df.fillna(0, ["gap", "risk_months", "anomaly_months"])
