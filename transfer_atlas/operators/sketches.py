"""Approximate distinct counts and percentiles using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from transfer_atlas.functions.dates import month_index
from transfer_atlas.operators.annual import MEASURES
from transfer_atlas.operators.transactions import OBSERVED_KEY, with_period

# A theta sketch keeps the 2**14 smallest hashes: it is exact up to that count and has a standard
# error of 0.8% above it. Row order and duplicates do not affect the estimate.
_THETA_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def estimate_reporting_territories(indicators: DataFrame) -> DataFrame:
    """Count rows and estimate distinct territories for each category, indicator and year."""
    group_keys = ["category", "indicator", "year"]
    territory_count = theta_sketch_estimate(
        theta_sketch_agg("territory_id", _THETA_BITS)
    )
    return (
        indicators.dropna(subset=[*group_keys, "territory_id", "value"])
        .groupBy(*group_keys)
        .agg(count("*").alias("row_count"), territory_count.alias("territories"))
    )


def estimate_distinct_families(payments: DataFrame) -> DataFrame:
    """Estimate distinct families per territory, by month and over a rolling 12-month window.

    The rolling estimate merges monthly sketches, so each payment is read once, not twelve times.
    """
    monthly_sketches = (
        with_period(payments.dropna(subset=["territory_id", "family_id"]))
        .groupBy(*OBSERVED_KEY)
        .agg(theta_sketch_agg("family_id", _THETA_BITS).alias("sketch"))
    )
    month_ordinal = month_index(col("year"), col("month"))
    rolling_window = (
        Window.partitionBy("territory_id").orderBy(month_ordinal).rangeBetween(-11, 0)
    )
    rolling_sketch = theta_union_agg("sketch", _THETA_BITS).over(rolling_window)
    return monthly_sketches.select(
        *OBSERVED_KEY,
        theta_sketch_estimate("sketch").alias("families"),
        theta_sketch_estimate(rolling_sketch).alias("families_12m"),
    )


def _estimate_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    column: str,
    count_alias: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    percentiles = percentile_approx(column, list(quantiles.values()), _RANK_ACCURACY)
    aggregated = df.groupBy(*group_keys).agg(
        count(column).alias(count_alias), percentiles.alias("percentiles")
    )
    percentile_columns = [
        col("percentiles")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return aggregated.select(*group_keys, count_alias, *percentile_columns)


def estimate_measure_percentiles(annual: DataFrame) -> DataFrame:
    """Estimate percentiles of each measure across territories, by year."""
    unpivoted = annual.unpivot("year", list(MEASURES), "measure", "value").dropna(
        subset="value"
    )
    quantiles = {f"p{percent}": percent / 100 for percent in (10, 25, 50, 75, 90, 99)}
    return _estimate_percentiles(
        unpivoted, ["year", "measure"], "value", "value_count", quantiles
    )


def estimate_delay_percentiles(delays: DataFrame) -> DataFrame:
    """Estimate withdrawal delay percentiles for each territory."""
    territory_delays = delays.filter(col("territory_id").isNotNull())
    quantiles = {f"p{percent}_seconds": percent / 100 for percent in (50, 90, 99)}
    return _estimate_percentiles(
        territory_delays, ["territory_id"], "delay_seconds", "payment_count", quantiles
    )
