"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``output_dir`` processes only files added since the previous run.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from transfer_atlas.sources.inputs import TERRITORIES
from transfer_atlas.sources.outputs import OutputFolder
from transfer_atlas.streaming.indicators import (
    DeliveryIngest,
    MonthlyRiskTotals,
    RevisionsInForce,
    YearlyTrend,
)
from transfer_atlas.streaming.transactions import (
    CLAIM_PERIOD,
    DailyWithdrawals,
    RiskAlerts,
    UnclaimedPayments,
)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV lines as they arrive and count each file's lines by outcome.

    Valid rows and quarantined lines are appended to their tables exactly once, using the same rules
    as batch ingestion.
    """
    return DeliveryIngest(OutputFolder(spark, output_dir)).catch_up(data_dir)


def stream_latest_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current revision of each indicator value.

    Revisions are ordered by publication time, so a late-arriving older one never overwrites a newer
    one. A retraction is kept as a row with a null value.
    """
    return RevisionsInForce(OutputFolder(spark, output_dir)).catch_up(data_dir)


def stream_yearly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain yearly transfer totals as indicator rows arrive.

    A late-arriving row with an earlier line number replaces the previously counted value, so the
    final totals match the batch trend.
    """
    return YearlyTrend(OutputFolder(spark, output_dir)).catch_up(data_dir)


def stream_monthly_risk_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain totals of the monthly estimates by risk band as indicator rows arrive.

    A territory's months count as low risk until its total arrives, and are then reclassified.
    """
    return MonthlyRiskTotals(OutputFolder(spark, output_dir)).catch_up(data_dir)


def stream_observed_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for territory-months whose observed withdrawal rate is too low.

    Consumes both the payment and withdrawal streams. An alert is raised for the high and moderate
    risk bands, and cleared once later withdrawals bring the rate out of those bands.
    """
    return RiskAlerts(OutputFolder(spark, output_dir)).catch_up(data_dir)


def stream_daily_withdrawals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily withdrawal counts and amounts per state.

    Redelivered rows are deduplicated and late rows are counted by event date. Rows with no match in
    the territory lookup table are grouped under a null state.
    """
    job = DailyWithdrawals(
        OutputFolder(spark, output_dir), TERRITORIES.read(spark, data_dir)
    )
    return job.catch_up(data_dir)


def stream_unclaimed_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: timedelta = CLAIM_PERIOD,
) -> DataFrame:
    """Track payments with no withdrawal within the claim period (30 days by default).

    Any withdrawal within ``period`` of a payment's release marks it as claimed, even if the
    withdrawal record arrives late or before the payment record.
    """
    return UnclaimedPayments(OutputFolder(spark, output_dir), period).catch_up(data_dir)
