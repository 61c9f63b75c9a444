"""Queries over individual payment and withdrawal transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_atlas.operators import ageing, families, sketches, transactions
from transfer_atlas.queries.tables import monthly_metrics
from transfer_atlas.runtime import materialize
from transfer_atlas.sources.delivery import to_published_layout, write_delivery
from transfer_atlas.sources.inputs import PAYMENTS, TERRITORIES, WITHDRAWALS
from transfer_atlas.sources.outputs import OBSERVED_MONTHLY, OutputFolder


def _read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return PAYMENTS.read(spark, data_dir), WITHDRAWALS.read(spark, data_dir)


def observed_monthly_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save observed monthly payments, withdrawals and risk bands.

    This is the observed counterpart of the estimated monthly table, in integer cents. Transactions
    are attributed to their reference month, regardless of when they occurred.
    """
    observed_df = transactions.observed_monthly(*_read_feeds(spark, data_dir))
    return OutputFolder(spark, output_dir).save(OBSERVED_MONTHLY, observed_df)


def estimate_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated withdrawal rates and risk bands with the observed ones.

    Returns a confusion matrix of risk bands per year, with the mean rate error. Amounts are not
    compared because the transactions may cover only a subset of families.
    """
    observed_df = transactions.observed_monthly(*_read_feeds(spark, data_dir))
    return transactions.compare_with_estimates(
        monthly_metrics(spark, data_dir), observed_df
    )


def high_risk_streaks(
    spark: SparkSession, data_dir: str, min_months: int = 2
) -> DataFrame:
    """Find territories that stayed in the highest risk band for consecutive months.

    A single month may be noise, but a streak suggests an outage. Returns one row per streak of at
    least ``min_months`` calendar months, with its gap and minimum withdrawal rate.
    """
    observed_df = transactions.observed_monthly(*_read_feeds(spark, data_dir))
    return transactions.find_risk_streaks(observed_df, min_months)


def payment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each payment with its withdrawals and assign a settlement status.

    The ``status`` explains the gap: 'unclaimed', 'partial', 'settled', 'overdrawn', 'not_payable'
    for a reversal or zero amount, or 'no_payment' for withdrawals with no matching payment.
    """
    return transactions.reconcile_payments(*_read_feeds(spark, data_dir))


def open_balance_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each territory's month-end balance of released but unwithdrawn funds, by age.

    Recent balances are likely to be withdrawn soon. Older balances suggest families that cannot
    access the funds or no longer exist.
    """
    return ageing.compute_aged_balances(*_read_feeds(spark, data_dir))


def seasonality_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive seasonal weights and withdrawal factors from observed transactions.

    Returns twelve rows, aggregated across all years and territories, for recalibrating the rules
    behind the monthly estimates.
    """
    return transactions.calibrate_seasonality(*_read_feeds(spark, data_dir))


def indicators_from_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate payments into the three annual indicators and write them as a CSV delivery.

    The output uses the publisher's schema, so the main job can run on payment data. Family counts
    are exact.
    """
    input_dfs = PAYMENTS.read(spark, data_dir), TERRITORIES.read(spark, data_dir)
    indicators_df = materialize(transactions.build_yearly_indicators(*input_dfs))
    write_delivery(indicators_df, OutputFolder(spark, output_dir))
    return to_published_layout(indicators_df)


def family_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, retained and exiting families per territory and month.

    A stable family count can hide high churn. Only payments with a positive amount and a known
    family and territory are included.
    """
    return families.compute_turnover(PAYMENTS.read(spark, data_dir))


def repeated_family_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find families with unreversed duplicate payments for the same month.

    Returns one row per family and month for auditing. Redelivered payments are not flagged.
    """
    return families.find_duplicate_payments(PAYMENTS.read(spark, data_dir))


def approx_distinct_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and rolling 12-month distinct family counts per territory.

    Monthly counts are not additive because most families are paid every month. The rolling window
    covers twelve calendar months and counts each family once.
    """
    return sketches.estimate_distinct_families(PAYMENTS.read(spark, data_dir))


def approx_withdrawal_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate withdrawal delay percentiles per territory.

    Returns the p50, p90 and p99 delay in seconds from a payment's release to its first subsequent
    withdrawal. Long delays suggest poor access to a bank.
    """
    return sketches.estimate_delay_percentiles(
        transactions.compute_withdrawal_delays(*_read_feeds(spark, data_dir))
    )
