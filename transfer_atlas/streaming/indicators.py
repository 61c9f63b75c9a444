"""Streaming jobs for the publisher's feeds: CSV deliveries, indicator rows and revisions."""

from __future__ import annotations

import json
from abc import abstractmethod
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when
from pyspark.sql.streaming import StreamingQuery

from transfer_atlas.functions.numeric import sum_or_zero
from transfer_atlas.operators.annual import CELL_KEY
from transfer_atlas.operators.monthly import build_monthly_table
from transfer_atlas.operators.revisions import revisions_in_force
from transfer_atlas.runtime import cached
from transfer_atlas.sources import delivery, files
from transfer_atlas.sources.inputs import DELIVERY_LINES, INDICATORS, REVISIONS
from transfer_atlas.sources.outputs import LOADED_ROWS, QUARANTINE
from transfer_atlas.streaming.job import StreamJob
from transfer_atlas.streaming.tables import AppendTable, SnapshotTable, UpsertTable
from transfer_atlas.streaming.totals import compute_shard_keys, build_totals_changelog

_ANNUAL_KEY_SCHEMA = "territory_id bigint, territory_name string, year int"

# Running totals are decimals, so retractions leave no rounding error. Values too large for that
# type are summed separately to avoid overflow and loss of precision in the smaller values.
_EXACT, _EXACT_BELOW = "decimal(38,12)", 1e18
# A bigint fits 900 million amounts of this size in cents, and each sum covers only one batch.
_CENTS_THRESHOLD = 1e8


class DeliveryIngest(StreamJob):
    """Ingests CSV lines, quarantines invalid ones and reports outcome counts per file."""

    name = "delivery_ingest"
    feeds = (DELIVERY_LINES,)

    @property
    def loaded(self) -> AppendTable:
        """The programme's valid lines, as a long-format indicator table."""
        return AppendTable(self.spark, f"{self.folder}/indicators", LOADED_ROWS.schema)

    @property
    def quarantine(self) -> AppendTable:
        """The rejected lines with their rejection reasons."""
        return AppendTable(self.spark, f"{self.folder}/quarantine", QUARANTINE.schema)

    @property
    def tallies(self) -> AppendTable:
        """Outcome counts per file and batch; a file may span several batches."""
        count_fields = ", ".join(f"{outcome} bigint" for outcome in delivery.OUTCOMES)
        return AppendTable(
            self.spark, f"{self.folder}/tallies", f"file_name string, {count_fields}"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return delivery.validate_lines(lines, self.settings.programme)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            self.loaded.append(delivery.get_loaded_rows(validated_df), batch_id)
            self.quarantine.append(delivery.get_rejected_lines(validated_df), batch_id)
            self.tallies.append(delivery.count_outcomes_by_file(validated_df), batch_id)

    def result(self) -> DataFrame:
        agg_exprs = [F.sum(outcome).alias(outcome) for outcome in delivery.OUTCOMES]
        return self.tallies.read().groupBy("file_name").agg(*agg_exprs)


class RevisionsInForce(StreamJob):
    """Maintains the effective revision of each cell, handling late and duplicate revisions."""

    name = "revisions_in_force"
    feeds = (REVISIONS,)

    @property
    def winners(self) -> UpsertTable:
        """One row per revised cell, including retracted cells."""
        schema = (
            f"{_ANNUAL_KEY_SCHEMA}, indicator string, revision_id bigint, value double, "
            "retracted boolean"
        )
        return UpsertTable(self.spark, f"{self.folder}/winners", schema, CELL_KEY)

    def transform(self, revisions: DataFrame) -> DataFrame:
        return revisions_in_force(revisions, self.settings.programme)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.winners.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.winners.read()


class _AnnualTotals(StreamJob):
    """Aggregates annual totals that a late row with a lower line number can supersede.

    The streaming state holds each annual row's current total. Each batch adds the new
    contributions of the changed rows and retracts their previous ones, which avoids a full
    recomputation.
    """

    feeds = (INDICATORS,)
    # The result's grouping columns with their types, its row count column and its summed columns.
    groups: dict[str, str]
    counter: str
    amounts: tuple[str, ...]

    @abstractmethod
    def relevant(self, indicators: DataFrame) -> DataFrame:
        """Filter to the long-format rows that can affect the totals."""

    @abstractmethod
    def contributions(self, annual_df: DataFrame) -> DataFrame:
        """Derive the rows to aggregate from annual rows, preserving all input columns."""

    @property
    def totals(self) -> SnapshotTable:
        """The running totals, one row per group."""
        columns = [
            *(f"{name} {data_type}" for name, data_type in self.groups.items()),
            f"{self.counter} bigint",
            *(f"{amount} {_EXACT}, {amount}_excess double" for amount in self.amounts),
        ]
        return SnapshotTable(self.spark, f"{self.folder}/totals", ", ".join(columns))

    @property
    def _shards_file(self) -> str:
        return f"{self.checkpoint}/shards"

    def start(
        self,
        data_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the stream. Shard keys are derived once from the feed size, then reused."""
        if not files.read_text(self.spark, self._shards_file):
            if files.exists(self.spark, f"{self.checkpoint}/state"):
                raise RuntimeError(
                    f"{self._shards_file} is missing; start again in a new folder"
                )
            shard_keys = compute_shard_keys(
                self.spark, files.size(self.spark, INDICATORS.location(data_dir))
            )
            files.write_text(self.spark, self._shards_file, json.dumps(shard_keys))
        return super().start(data_dir, every, files_per_batch)

    def transform(self, indicators: DataFrame) -> DataFrame:
        shard_keys = json.loads(files.read_text(self.spark, self._shards_file))
        return build_totals_changelog(
            self.relevant(indicators), self.settings.programme, shard_keys
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = [sum_or_zero(self.counter).alias(self.counter)]
        for name in self.amounts:
            agg_exprs.append(
                self._exact_sum(col(name), col(f"{name}_added")).alias(name)
            )
            agg_exprs.append(sum_or_zero(f"{name}_excess").alias(f"{name}_excess"))
        totals = self.totals.read(before=batch_id)
        totals = totals.unionByName(self._entries(batch_df), allowMissingColumns=True)
        totals = totals.groupBy(*self.groups).agg(*agg_exprs)
        self.totals.replace(totals.filter(col(self.counter) > 0), batch_id)

    def _exact_sum(self, saved_total: Column, delta: Column) -> Column:
        """Return the decimal sum over rows that hold either a saved total or a delta."""
        return sum_or_zero(coalesce(saved_total, delta.cast(_EXACT)))

    def _entries(self, changelog: DataFrame) -> DataFrame:
        delta_cols = []
        for name in self.amounts:
            delta = col(name) * col("sign")
            fits_decimal = F.abs(name) < _EXACT_BELOW
            delta_cols.append(when(fits_decimal, delta).alias(f"{name}_added"))
            delta_cols.append(when(~fits_decimal, delta).alias(f"{name}_excess"))
        count_delta = col("sign").cast("long").alias(self.counter)
        return self.contributions(changelog).select(
            *self.groups, count_delta, *delta_cols
        )

    def result(self) -> DataFrame:
        amounts = [
            (col(a).cast("double") + col(f"{a}_excess")).alias(a) for a in self.amounts
        ]
        return self.totals.read().select(*self.groups, self.counter, *amounts)


class YearlyTrend(_AnnualTotals):
    """Maintains the total amount transferred per year."""

    name = "yearly_trend"
    groups = {"year": "int"}
    counter = "figures"
    amounts = ("total_value",)

    def relevant(self, indicators: DataFrame) -> DataFrame:
        return indicators.filter(
            col("indicator") == self.settings.programme.total_label
        )

    def contributions(self, annual_df: DataFrame) -> DataFrame:
        return annual_df


class MonthlyRiskTotals(_AnnualTotals):
    """Aggregates monthly estimates by risk band; a year with no total counts as low risk."""

    name = "monthly_risk_totals"
    groups = {"year": "int", "month": "int", "risk_band": "string"}
    counter = "territory_months"
    amounts = ("paid_est", "withdrawn_est", "gap")

    def relevant(self, indicators: DataFrame) -> DataFrame:
        return indicators.filter(col("year") >= self.settings.monthly.first_year)

    def contributions(self, annual_df: DataFrame) -> DataFrame:
        with_null_beneficiaries = annual_df.withColumn(
            "beneficiaries", lit(None).cast("double")
        )
        return build_monthly_table(with_null_beneficiaries, self.settings.monthly)

    def _exact_sum(self, saved_total: Column, delta: Column) -> Column:
        """Sum small deltas as integers to avoid decimal overhead; estimates are whole cents."""
        is_small = F.abs(delta) < _CENTS_THRESHOLD
        cents_sum = sum_or_zero(when(is_small, rint(delta * 100)).cast("long"))
        decimal_sum = super()._exact_sum(saved_total, when(~is_small, delta))
        return (cents_sum * Decimal("0.01") + decimal_sum).cast(_EXACT)
