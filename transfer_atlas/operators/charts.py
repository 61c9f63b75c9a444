"""Small aggregate tables for the dashboard's charts.

Single-year charts expect input that is already filtered to that year. Every ranking uses a key
as its final tie-breaker, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    sort_array,
    when,
)

from transfer_atlas.functions.numeric import (
    log_bin,
    money_sum,
    sum_or_zero,
    two_decimal_mean,
)
from transfer_atlas.operators.annual import ANNUAL_KEY, TERRITORY_KEY
from transfer_atlas.operators.ordering import get_top_rows

# Row limits for the dashboard's rankings.
TOP_TERRITORIES, TOP_ANOMALOUS_NAMES = 15, 20

# Scatter plot grid cells per log unit; each cell is about 13% wider than the previous one.
_CELLS_PER_UNIT = 8

_PROFILE_FEATURES = ("total_value", "beneficiaries", "avg_value", "avg_rate", "avg_gap")


def get_year_options(annual: DataFrame) -> DataFrame:
    """Return the available years in ascending order, with the latest marked as the default."""
    years = annual.agg(sort_array(collect_set("year")).alias("years"))
    return years.withColumn("year", explode("years")).select(
        "year", (col("year") == array_max("years")).alias("is_default")
    )


def compute_transfer_trend(annual: DataFrame) -> DataFrame:
    """Return the total transferred in each year."""
    totals = annual.groupBy("year").agg(sum_or_zero("total_value").alias("total_value"))
    return totals.orderBy("year")


def get_largest_transfers(annual: DataFrame, limit: int = TOP_TERRITORIES) -> DataFrame:
    """Return the annual rows with the largest non-null totals."""
    reported = annual.filter(col("total_value").isNotNull())
    transfers = reported.select(*ANNUAL_KEY, "total_value", "avg_value")
    return get_top_rows(transfers, limit, [desc("total_value"), *TERRITORY_KEY])


def sum_payments_and_withdrawals(monthly: DataFrame) -> DataFrame:
    """Sum estimated payments and withdrawals by month across all territories."""
    sums = [money_sum(column).alias(column) for column in ("paid_est", "withdrawn_est")]
    return monthly.groupBy("year", "month").agg(*sums).orderBy("year", "month")


def get_largest_gaps(monthly: DataFrame, limit: int = TOP_TERRITORIES) -> DataFrame:
    """Return the top territory names by unwithdrawn amount, combining same-named territories."""
    gaps = monthly.groupBy("territory_name").agg(money_sum("gap").alias("gap"))
    return get_top_rows(gaps, limit, [desc("gap"), "territory_name"])


def compute_risk_distribution(monthly: DataFrame) -> DataFrame:
    """Count the territory-months in each risk band present in the data."""
    counts = monthly.groupBy("risk_band").agg(count("*").alias("territory_months"))
    return counts.orderBy("risk_band")


def summarise_clusters(clusters: DataFrame) -> DataFrame:
    """Return each cluster's size and the means of its unscaled features."""
    means = [F.round(avg(feature), 2).alias(feature) for feature in _PROFILE_FEATURES]
    return (
        clusters.filter(col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(count("*").alias("territories"), *means)
        .orderBy("cluster")
    )


def get_largest_errors(
    predictions: DataFrame, limit: int = TOP_TERRITORIES
) -> DataFrame:
    """Return the territories with the largest absolute forecast errors."""
    errors = predictions.select(*TERRITORY_KEY, "target", "predicted", "absolute_error")
    return get_top_rows(errors, limit, [desc("absolute_error"), *TERRITORY_KEY])


def get_most_anomalous_territories(
    anomalies: DataFrame, limit: int = TOP_ANOMALOUS_NAMES
) -> DataFrame:
    """Return the top territory names by anomalous months, with those months' mean gap and rate."""
    stats_by_name = anomalies.groupBy("territory_name").agg(
        count("*").alias("occurrences"),
        two_decimal_mean("gap").alias("avg_gap"),
        two_decimal_mean("withdrawal_rate_pct").alias("avg_rate"),
    )
    sort_order = [desc("occurrences"), desc_nulls_last("avg_gap"), "territory_name"]
    return get_top_rows(stats_by_name, limit, sort_order)


def bin_scatter_points(
    df: DataFrame, x_col: str, y_col: str, series_col: str
) -> DataFrame:
    """Bin scatter points on a logarithmic grid, returning one marker per year, series and cell.

    Each marker has the mean coordinates of its ``points``, their ``year``, and their mean benefit
    for sizing. A row that is alone in its cell, such as an outlier, keeps its exact coordinates and
    name. Rows missing either coordinate are counted in a marker whose x and y are null.
    """
    has_coords = isnotnull(x_col) & isnotnull(y_col)
    bin_cols = [
        log_bin(axis, _CELLS_PER_UNIT).alias(f"cell_of_{axis}") for axis in ("x", "y")
    ]
    return (
        df.withColumns(
            {"x": when(has_coords, col(x_col)), "y": when(has_coords, col(y_col))}
        )
        .groupBy("year", col(series_col).cast("string").alias("series"), *bin_cols)
        .agg(
            *(avg(column).alias(column) for column in ("x", "y", "avg_value")),
            count("*").alias("points"),
            when(count("*") == 1, F.min("territory_name")).alias("territory_name"),
        )
        .drop("cell_of_x", "cell_of_y")
    )
