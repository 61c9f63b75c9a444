"""Read-only dashboard queries over the saved tables. No models are fitted here."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from transfer_atlas.operators import charts
from transfer_atlas.operators.annual import resolve_year
from transfer_atlas.operators.scorecard import scorecard
from transfer_atlas.sources.outputs import (
    ANNUAL,
    ANOMALIES,
    CLUSTERS,
    MONTHLY,
    PREDICTIONS,
    SUMMARY,
    OutputFolder,
)

_HEADLINE_METRICS = (
    "territories_covered",
    "years_covered",
    "monthly_rows",
    "mean_withdrawal_rate_pct",
    "regression_r2",
    "anomaly_rows",
)

# The columns that each chart plots: label, value and optional second value.
_CHART_COLUMNS = {
    "yearly_transfer_trend": ("year", "total_value", None),
    "top_territories_by_value": ("territory_name", "total_value", "avg_value"),
    "paid_vs_withdrawn_by_month": ("month", "paid_est", "withdrawn_est"),
    "top_territories_by_gap": ("territory_name", "gap", None),
    "risk_band_counts": ("risk_band", "territory_months", None),
    "cluster_profile": ("cluster", "territories", "total_value"),
    "top_forecast_errors": ("territory_name", "absolute_error", "predicted"),
    "anomaly_ranking": ("territory_name", "occurrences", "avg_gap"),
}


def _to_chart_series(chart: str, df: DataFrame) -> DataFrame:
    label, value, second_value = _CHART_COLUMNS[chart]
    if "position" not in df.columns:
        # These charts have one row per year, month, band or cluster, ordered by that label.
        df = df.withColumn("position", row_number().over(Window.orderBy(label)))
    return df.select(
        lit(chart).alias("chart"),
        "position",
        col(label).cast("string").alias("label"),
        col(value).cast("double").alias("value"),
        (col(second_value) if second_value else lit(None))
        .cast("double")
        .alias("second_value"),
    )


class Dashboard:
    """Reads the saved outputs of a finished run and builds the small tables the dashboard shows."""

    def __init__(self, outputs: OutputFolder) -> None:
        self.summary = outputs.read(SUMMARY)
        self.annual = outputs.read(ANNUAL)
        self.monthly = outputs.read(MONTHLY)
        self.predictions = outputs.read(PREDICTIONS)
        self.clusters = outputs.read(CLUSTERS)
        self.anomalies = outputs.read(ANOMALIES)

    def headline(self) -> DataFrame:
        """Return the six headline metrics shown at the top of the page."""
        return self.summary.select(*_HEADLINE_METRICS)

    def years(self) -> DataFrame:
        """Return the options for the year selector."""
        return charts.get_year_options(self.annual)

    def charts(self, year: int | None = None) -> dict[str, DataFrame]:
        """Return each chart's DataFrame for the given year, defaulting to the latest."""
        is_selected_year = col("year") == resolve_year(self.annual, year)
        monthly = self.monthly.filter(is_selected_year)
        return {
            "yearly_transfer_trend": charts.compute_transfer_trend(self.annual),
            "top_territories_by_value": charts.get_largest_transfers(
                self.annual.filter(is_selected_year)
            ),
            "paid_vs_withdrawn_by_month": charts.sum_payments_and_withdrawals(monthly),
            "top_territories_by_gap": charts.get_largest_gaps(monthly),
            "risk_band_counts": charts.compute_risk_distribution(monthly),
            "cluster_profile": charts.summarise_clusters(self.clusters),
            "top_forecast_errors": charts.get_largest_errors(self.predictions),
            "anomaly_ranking": charts.get_most_anomalous_territories(
                self.anomalies.filter(is_selected_year)
            ),
        }

    def series(self, year: int | None = None) -> DataFrame:
        """Union all charts in long format: ``chart``, ``position``, ``label`` and up to two values."""
        chart_series = [
            _to_chart_series(chart, df) for chart, df in self.charts(year).items()
        ]
        return reduce(DataFrame.unionByName, chart_series)

    def scatter_plots(self, year: int | None = None) -> DataFrame:
        """Return the binned points of all three scatter plots, identified by ``chart``.

        'clusters' plots families against transfer value by cluster, and 'forecast' plots actual
        against predicted transfers. 'anomalies' plots paid against withdrawn by risk band for the
        selected year's anomalous months. The first two always show the latest year, as recorded
        on their points.
        """
        anomalies = self.anomalies.filter(
            col("year") == resolve_year(self.annual, year)
        )
        plot_specs = {
            "clusters": (self.clusters, "beneficiaries", "total_value", "cluster"),
            "forecast": (self.predictions, "target", "predicted", "year"),
            "anomalies": (anomalies, "paid_est", "withdrawn_est", "risk_band"),
        }
        binned_points = [
            charts.bin_scatter_points(*spec).select(lit(chart).alias("chart"), "*")
            for chart, spec in plot_specs.items()
        ]
        return reduce(DataFrame.unionByName, binned_points)

    def scorecard(self) -> DataFrame:
        """Return one row per territory with all findings, for prioritising audits."""
        return scorecard(
            self.annual, self.monthly, self.anomalies, self.clusters, self.predictions
        )
