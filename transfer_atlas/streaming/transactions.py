"""Streaming jobs for the bank's feeds: payments and withdrawals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from transfer_atlas.functions.bands import LOW_RISK
from transfer_atlas.functions.dates import period_index
from transfer_atlas.operators.transactions import (
    OBSERVED_KEY,
    sum_cents,
    build_ledger,
    with_observed_risk,
)
from transfer_atlas.sources.inputs import PAYMENTS, WITHDRAWALS
from transfer_atlas.sources.outputs import OutputFolder
from transfer_atlas.streaming.job import StreamJob
from transfer_atlas.streaming.tables import SnapshotTable, UpsertTable

CLAIM_PERIOD = timedelta(days=30)


class RiskAlerts(StreamJob):
    """Maintains alerts for territory-months with a low withdrawal rate, clearing on recovery."""

    name = "risk_alerts"
    feeds = (PAYMENTS, WITHDRAWALS)

    @property
    def alerts(self) -> UpsertTable:
        """The at-risk territory-months; a row is deleted when it returns to the low-risk band."""
        schema = (
            "territory_id bigint, year int, month int, paid_cents bigint, withdrawn_cents bigint, "
            "withdrawal_rate_pct double, risk_band string"
        )
        is_at_risk = col("risk_band") != LOW_RISK
        return UpsertTable(
            self.spark, f"{self.folder}/alerts", schema, OBSERVED_KEY, is_at_risk
        )

    def transform(self, payments: DataFrame, withdrawals: DataFrame) -> DataFrame:
        ledger = build_ledger(payments, withdrawals, *OBSERVED_KEY).dropna(
            subset="territory_id"
        )
        totals = ledger.groupBy(*OBSERVED_KEY).agg(*sum_cents())
        return with_observed_risk(totals, self.settings.monthly)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class DailyWithdrawals(StreamJob):
    """Maintains withdrawal counts and amounts per event date and state, including late rows."""

    name = "daily_withdrawals"
    feeds = (WITHDRAWALS,)

    def __init__(self, outputs: OutputFolder, territories: DataFrame) -> None:
        super().__init__(outputs)
        self.states = territories.select("territory_id", "state_id")

    @property
    def totals(self) -> SnapshotTable:
        """One row per day and state; small enough to rewrite in every batch."""
        schema = (
            "withdrawn_on date, state_id bigint, withdrawal_count bigint, withdrawn_cents bigint, "
            "largest_cents bigint"
        )
        return SnapshotTable(self.spark, f"{self.folder}/totals", schema)

    def transform(self, withdrawals: DataFrame) -> DataFrame:
        dated_withdrawals = withdrawals.dropna(subset="withdrawn_at").select(
            "withdrawal_id",
            "territory_id",
            col("withdrawn_at").cast("date").alias("withdrawn_on"),
            "amount_cents",
        )
        return dated_withdrawals.dropDuplicates(["withdrawal_id"])

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to one row per territory and day so hot keys do not skew the join.
        batch_totals = batch_df.groupBy("withdrawn_on", "territory_id").agg(
            count("*").alias("withdrawal_count"),
            F.sum("amount_cents").alias("withdrawn_cents"),
            F.max("amount_cents").alias("largest_cents"),
        )
        totals = (
            self.totals.read(before=batch_id)
            .unionByName(
                batch_totals.join(self.states, "territory_id", "left").drop(
                    "territory_id"
                )
            )
            .groupBy("withdrawn_on", "state_id")
            .agg(
                F.sum("withdrawal_count").alias("withdrawal_count"),
                F.sum("withdrawn_cents").alias("withdrawn_cents"),
                F.max("largest_cents").alias("largest_cents"),
            )
        )
        self.totals.replace(totals, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class UnclaimedPayments(StreamJob):
    """Tracks payments with no withdrawal within the claim period after their release.

    A stream-stream join would keep every withdrawal in state indefinitely. Instead, time is
    bucketed into slots one claim period long. A payment's period starts in one slot and ends in
    the next, so only the last withdrawal in its slot and the first in the next are needed. State
    holds just those two withdrawal timestamps, regardless of arrival order or volume.
    """

    name = "unclaimed_payments"
    feeds = (PAYMENTS, WITHDRAWALS)
    _PAYMENT = ("territory_id", "family_id", "ref_month", "amount_cents")

    def __init__(self, outputs: OutputFolder, period: timedelta = CLAIM_PERIOD) -> None:
        if period.microseconds or period <= timedelta(0):
            raise ValueError(
                "the claim period must be a positive whole number of seconds"
            )
        super().__init__(outputs)
        self.period = period

    @property
    def unclaimed(self) -> UpsertTable:
        """The payments not yet claimed, each with its claim deadline as ``due_at``."""
        schema = (
            "payment_id bigint, territory_id bigint, family_id bigint, ref_month date, "
            "amount_cents bigint, due_at timestamp_ntz, claimed boolean"
        )
        location = f"{self.folder}/unclaimed"
        return UpsertTable(
            self.spark, location, schema, ["payment_id"], ~col("claimed")
        )

    def transform(self, payments: DataFrame, withdrawals: DataFrame) -> DataFrame:
        period_seconds = int(self.period.total_seconds())
        withdrawn_at = col("withdrawn_at")
        bucketed_payments = payments.filter(col("amount_cents") > 0).withColumn(
            "slot", period_index(col("released_at"), period_seconds)
        )
        bucketed_withdrawals = (
            withdrawals.dropna(subset=["payment_id", "withdrawn_at"])
            .withColumn("slots_back", explode(lit([0, 1])))
            .select(
                "payment_id",
                (period_index(withdrawn_at, period_seconds) - col("slots_back")).alias(
                    "slot"
                ),
                when(col("slots_back") == 0, withdrawn_at).alias("in_slot"),
                when(col("slots_back") == 1, withdrawn_at).alias("in_next_slot"),
            )
        )
        released_at = F.max("released_at")
        due_at = released_at + lit(self.period)
        is_claimed = (F.max("in_slot") >= released_at) | (
            F.min("in_next_slot") <= due_at
        )
        return (
            bucketed_payments.unionByName(
                bucketed_withdrawals, allowMissingColumns=True
            )
            .groupBy("payment_id", "slot")
            .agg(
                *(F.max(column).alias(column) for column in self._PAYMENT),
                due_at.alias("due_at"),
                is_claimed.eqNullSafe(True).alias("claimed"),
            )
            .dropna(subset="due_at")
            .drop("slot")
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.unclaimed.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return all unclaimed payments, treating every claim period as expired.

        While the feeds are still active, filter ``unclaimed.read()`` on ``due_at`` instead.
        """
        return self.unclaimed.read().select("payment_id", *self._PAYMENT)
