"""Data for the dashboard's descriptive charts, computed directly from the raw indicators.

``year=None`` selects the latest year in the annual table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_atlas.operators import charts
from transfer_atlas.operators.annual import filter_year
from transfer_atlas.operators.monthly import build_monthly_table
from transfer_atlas.queries.tables import annual_metrics


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable years, with the default flagged.

    Includes only years with annual rows, in ascending order. The latest year is the default.
    """
    return charts.get_year_options(annual_metrics(spark, data_dir))


def yearly_transfer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount transferred per year.

    This is the trend line across all territories. A year whose totals are all null shows 0.
    """
    return charts.compute_transfer_trend(annual_metrics(spark, data_dir))


def top_territories_by_value(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the 15 largest transfers in a year.

    Each row includes the mean benefit, which sets the bar colour. Ties are broken by lower code.
    """
    return charts.get_largest_transfers(
        filter_year(annual_metrics(spark, data_dir), year)
    )


def _load_monthly_for_year(
    spark: SparkSession, data_dir: str, year: int | None
) -> DataFrame:
    return build_monthly_table(filter_year(annual_metrics(spark, data_dir), year))


def paid_vs_withdrawn_by_month(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return estimated payments and withdrawals for each month of a year.

    The gap between the two series is the amount not withdrawn. Returns no rows for years before
    the start of the monthly table.
    """
    return charts.sum_payments_and_withdrawals(
        _load_monthly_for_year(spark, data_dir, year)
    )


def top_territories_by_gap(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the top 15 territory names by amount paid but not withdrawn in a year.

    The chart is labelled by name, so territories with the same name are summed together.
    """
    return charts.get_largest_gaps(_load_monthly_for_year(spark, data_dir, year))


def risk_band_counts(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Count a year's territory-months by risk band.

    Months with a null rate count as low risk. Empty bands are omitted.
    """
    return charts.compute_risk_distribution(
        _load_monthly_for_year(spark, data_dir, year)
    )
