"""Output dataset definitions and read/write access to a run's output directory."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from transfer_atlas.runtime import run_concurrently, new_shared_path, create_local_table
from transfer_atlas.sources import files
from transfer_atlas.sources.inputs import INDICATORS

_log = logging.getLogger(__name__)
_MAX_CONCURRENT_WRITES = 8


@dataclass(frozen=True)
class Dataset:
    """An output dataset: a Parquet table, optionally partitioned by year, or a JSON record."""

    name: str
    schema: str
    file_format: str = "parquet"
    by_year: bool = False

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return StructType.fromDDL(self.schema).names


_KEY_SCHEMA = "territory_id bigint, territory_name string, year int"
_ANNUAL_SCHEMA = (
    f"{_KEY_SCHEMA}, total_value double, beneficiaries double, avg_value double, "
    "value_growth_pct double, beneficiary_growth_pct double"
)
_MONTHLY_SCHEMA = (
    f"{_ANNUAL_SCHEMA}, month int, seasonality double, paid_est double, beneficiaries_est double, "
    "withdrawal_factor double, withdrawn_est double, withdrawal_rate_pct double, gap double, "
    "risk_band string"
)
_OBSERVED_SCHEMA = (
    "territory_id bigint, year int, month int, beneficiaries bigint, paid_cents bigint, "
    "withdrawn_cents bigint, gap_cents bigint, withdrawal_rate_pct double, risk_band string"
)
_SUMMARY_SCHEMA = (
    "years_covered bigint, territories_covered bigint, latest_year int, top_territory string, "
    "top_value double, monthly_rows bigint, mean_withdrawal_rate_pct double"
)
_LAG_SCHEMA = (
    "lag_value_1 double, lag_value_2 double, lag_beneficiaries_1 double, lag_avg_1 double, "
    "lag_growth_1 double"
)
_ANOMALY_SCORE_SCHEMA = "anomaly_flag int, anomaly_score double"

# Loaded and rejected rows are partitions of one directory, so a single write commits both.
INGESTED = "ingested"
LOADED_ROWS = Dataset(
    f"{INGESTED}/outcome=loaded",
    f"line_no bigint, {_KEY_SCHEMA}, category string, indicator string, value double",
)
QUARANTINE = Dataset(
    f"{INGESTED}/outcome=rejected",
    "line_no bigint, file_name string, reason string, raw_line string",
)
ANNUAL = Dataset("annual", _ANNUAL_SCHEMA, by_year=True)
MONTHLY = Dataset("monthly", _MONTHLY_SCHEMA, by_year=True)
MONTHLY_SERIES = Dataset(
    "monthly_series",
    f"{_KEY_SCHEMA}, month int, paid_est double, withdrawn_est double, gap double, "
    "withdrawal_rate_pct double, risk_band string",
    by_year=True,
)
# Matches the input table's name and layout, so its parent directory can be used as a data_dir.
REPAIRED_ROWS = Dataset(
    "repaired/indicator_rows.parquet",
    f"{INDICATORS.schema}, label_repaired boolean, code_repaired boolean, name_repaired boolean",
)
FIGURE_HISTORY = Dataset(
    "figure_history",
    f"{_KEY_SCHEMA}, indicator string, version int, value double, revision_id bigint, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz",
)
OBSERVED_MONTHLY = Dataset("observed_monthly", _OBSERVED_SCHEMA, by_year=True)

# The same record at two stages: first written with the tables, then extended with model metrics.
TABLE_SUMMARY = Dataset("summary", _SUMMARY_SCHEMA, "json")
SUMMARY = Dataset(
    "summary",
    f"{_SUMMARY_SCHEMA}, regression_r2 double, clusters int, silhouette_score double, anomaly_rows bigint",
    "json",
)

PREDICTIONS = Dataset(
    "predictions",
    f"{_ANNUAL_SCHEMA}, {_LAG_SCHEMA}, target double, predicted double, absolute_error double",
)
NEXT_YEAR_FORECAST = Dataset(
    "next_year_forecast", f"{_KEY_SCHEMA}, {_LAG_SCHEMA}, predicted double"
)
CLUSTERS = Dataset(
    "clusters", f"{_ANNUAL_SCHEMA}, avg_rate double, avg_gap double, cluster int"
)
ANOMALIES = Dataset("anomalies", f"{_MONTHLY_SCHEMA}, {_ANOMALY_SCORE_SCHEMA}")
OBSERVED_ANOMALIES = Dataset(
    "observed_anomalies", f"{_OBSERVED_SCHEMA}, {_ANOMALY_SCORE_SCHEMA}"
)
ANOMALY_MODEL = Dataset(
    "anomaly_model",
    "features array<string>, means array<double>, deviations array<double>, rows bigint, "
    "leaves array<bigint>, lows array<array<double>>, highs array<array<double>>, "
    "path_lengths array<double>, sample_size bigint, cut double",
)
FORECAST_METRICS = Dataset(
    "forecast_metrics",
    "model string, test_year int, r2 double, mae double, rows_tested bigint",
    "json",
)
CLUSTER_METRICS = Dataset(
    "cluster_metrics",
    "algorithm string, clusters int, silhouette_score double, cluster_profile array<struct<"
    "cluster: int, total_value: double, beneficiaries: double, avg_value: double, "
    "value_growth_pct: double, avg_rate: double, avg_gap: double>>",
    "json",
)
ANOMALY_METRICS = Dataset(
    "anomaly_metrics",
    "algorithm string, rows_analyzed bigint, anomaly_rows bigint, anomaly_rate_pct double",
    "json",
)


class IncompleteOutputs(RuntimeError):
    """Raised when required outputs are missing or were partially written by an interrupted run."""


class OutputFolder:
    """A run's output directory, with one subdirectory per dataset.

    If ``root`` is omitted, a new path in the cluster's shared directory is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark)

    def location(self, dataset: Dataset) -> str:
        """Return the path of the dataset's directory."""
        return f"{self.root}/{dataset.name}"

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the dataset with its declared schema and column order."""
        reader = self.spark.read.schema(dataset.schema).format(dataset.file_format)
        return reader.load(self.location(dataset)).select(*dataset.columns)

    def read_complete(self, dataset: Dataset) -> DataFrame:
        """Read the dataset, raising ``IncompleteOutputs`` if it is missing or partially written."""
        if not self.is_complete(dataset):
            raise IncompleteOutputs(
                f"{self.location(dataset)} is missing or half written"
            )
        return self.read(dataset)

    def save(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite the dataset, including partitions absent from ``df``, and read it back."""
        writer = files.get_overwrite_writer(df.select(*dataset.columns)).format(
            dataset.file_format
        )
        if dataset.by_year:
            writer = writer.partitionBy("year")
        if dataset.file_format == "json":
            writer = writer.option("ignoreNullFields", "false")
        writer.save(self.location(dataset))
        _log.info("saved %s", self.location(dataset))
        return self.read(dataset)

    def empty(self, dataset: Dataset) -> None:
        """Overwrite the dataset with an empty DataFrame."""
        self.save(dataset, create_local_table(self.spark, [], dataset.schema))

    def exists(self, dataset: Dataset) -> bool:
        """Return whether the dataset's path exists."""
        return files.exists(self.spark, self.location(dataset))

    def is_committed(self, dataset: Dataset) -> bool:
        """Return whether a full write was committed, even if a later merge is still pending."""
        return files.is_committed(self.spark, self.location(dataset))

    def is_complete(self, dataset: Dataset) -> bool:
        """Return whether the dataset is committed and has no pending partition swap."""
        return self.is_committed(dataset) and not self._pending_years(dataset)

    def replace_years(self, dataset: Dataset, years: list[int], df: DataFrame) -> None:
        """Overwrite the given year partitions from ``df``, leaving other partitions unchanged.

        ``df`` may derive from the target table. The rows are fully staged and the years journalled
        before the table is modified, so ``resume`` can finish the swap after any interruption.
        """
        if not years:
            return
        staged_df = df.select(*dataset.columns).filter(col("year").isin(years))
        files.get_overwrite_writer(staged_df).partitionBy("year").parquet(
            self._journal(dataset, "rows")
        )
        files.write_text(self.spark, self._journal(dataset, "years"), json.dumps(years))
        self.resume(dataset)

    def resume(self, dataset: Dataset) -> None:
        """Move any pending staged partitions into the table. This operation is idempotent."""
        years = self._pending_years(dataset)
        if not years:
            return
        table_dir = self.location(dataset)
        staging_dir = self._journal(dataset, "rows")
        # Once this marker exists, the partitions may hold new files and must not be truncated again.
        truncated_marker = f"{staging_dir}/_emptied"
        if not files.exists(self.spark, truncated_marker):
            self._empty_years(dataset, years)
            files.make_folder(self.spark, truncated_marker)
        for year in years:
            files.move_children(
                self.spark, f"{staging_dir}/year={year}", f"{table_dir}/year={year}"
            )
        files.write_text(self.spark, self._journal(dataset, "years"), "")
        _log.info("replaced the years %s of %s", years, table_dir)

    def _empty_years(self, dataset: Dataset, years: list[int]) -> None:
        empty_df = create_local_table(self.spark, [], dataset.schema).drop("year")

        def truncate_partition(year: int) -> None:
            files.get_overwrite_writer(empty_df).parquet(
                f"{self.location(dataset)}/year={year}"
            )

        for year_batch in batched(years, _MAX_CONCURRENT_WRITES):
            run_concurrently(
                self.spark, *(partial(truncate_partition, year) for year in year_batch)
            )

    def _journal(self, dataset: Dataset, entry_name: str) -> str:
        # Spark skips underscore-prefixed directories, and a full overwrite discards the journal.
        return f"{self.location(dataset)}/_staged/{entry_name}"

    def _pending_years(self, dataset: Dataset) -> list[int]:
        return json.loads(
            files.read_text(self.spark, self._journal(dataset, "years")) or "[]"
        )
