"""Core tables and the run summary, computed directly from the raw indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_atlas.operators.annual import (
    annual_figures,
    annual_table,
    with_forward_filled_growth,
    collect_indicator_lists,
)
from transfer_atlas.operators.monthly import build_monthly_table
from transfer_atlas.operators.summary import summarise
from transfer_atlas.runtime import materialize
from transfer_atlas.sources.inputs import INDICATORS


def annual_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total transfer, family count, mean benefit and growth per territory and year.

    Most other queries build on this table. A territory code has one row for each name it was
    reported under in a year. Growth is the percentage change from the code's previous row, and
    is null if either value is null or the previous value is 0.
    """
    return annual_table(INDICATORS.read(spark, data_dir))


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly payments, withdrawals, withdrawal rate, gap and risk band.

    The publisher only provides annual values, so each annual row from 2021 onwards is expanded to
    twelve months using fixed seasonal weights and withdrawal factors. Annual columns are retained.
    """
    return build_monthly_table(annual_metrics(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary for sanity-checking a load against the previous one.

    Includes coverage, latest year, largest territory, monthly row count and mean withdrawal rate.
    A renamed territory is counted once.
    """
    annual_df = materialize(annual_figures(INDICATORS.read(spark, data_dir)))
    return summarise(annual_df, build_monthly_table(annual_df))


def growth_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual growth after forward-filling null values.

    In the annual table, one null value makes two growth rates null. Here the null year shows no
    change and the following year shows the full change. No rows are added for missing years.
    """
    return with_forward_filled_growth(annual_metrics(spark, data_dir))


def all_indicators_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the indicators of all programmes per territory and year.

    Indicators are returned as an array sorted by label, so labels that the annual table ignores,
    including new and misspelt ones, can be explored without a schema change.
    """
    return collect_indicator_lists(INDICATORS.read(spark, data_dir))
