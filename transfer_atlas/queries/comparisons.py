"""Comparisons across territories, states and size classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_atlas.operators import comparisons, sketches
from transfer_atlas.queries.tables import annual_metrics
from transfer_atlas.sources.inputs import STATES, TERRITORIES


def state_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly transfers and family counts by state, by region and overall.

    Territories with no match in the lookup tables are grouped under 'unknown', so all three levels
    sum to the same totals.
    """
    lookup_tables = TERRITORIES.read(spark, data_dir), STATES.read(spark, data_dir)
    return comparisons.roll_up_by_area(annual_metrics(spark, data_dir), *lookup_tables)


def size_class_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare small, medium and large territories by year.

    Medium starts at 20,000 residents and large at 100,000; territories without a valid population
    are 'unknown'. The benefit is an exact median, which is robust to outliers.
    """
    territories = TERRITORIES.read(spark, data_dir)
    return comparisons.aggregate_by_size_class(
        annual_metrics(spark, data_dir), territories
    )


def coverage_vs_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each territory's families per 1,000 residents with its state's rate.

    Covers the latest year and only territories with a population and a state. A ratio well below
    1 suggests that the programme is not reaching some families.
    """
    territories = TERRITORIES.read(spark, data_dir)
    return comparisons.compare_coverage_with_state(
        annual_metrics(spark, data_dir), territories
    )


def expansion_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the territories that gained or lost families each year and compute median growth.

    Shows whether a change in the overall total was widespread or driven by a few large territories.
    The medians are exact.
    """
    return comparisons.summarise_yearly_growth(annual_metrics(spark, data_dir))


def transfer_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the yearly change in transfers into family count, amount per family and coverage.

    ``entered`` and ``exited`` are the totals of territories whose value appeared or disappeared.
    ``unexplained`` is the change where a family count is missing or a value is not positive.
    """
    return comparisons.decompose_yearly_change(annual_metrics(spark, data_dir))


def growth_outliers(
    spark: SparkSession, data_dir: str, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find outliers in transfer growth within each year.

    The bounds are ``iqr_multiplier`` interquartile ranges beyond that year's quartiles, so an
    increase common to all territories is not flagged.
    """
    return comparisons.find_growth_outliers(
        annual_metrics(spark, data_dir), iqr_multiplier
    )


def family_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each territory's share and cumulative share of families served, largest first.

    Covers the latest year. The cumulative share shows how many territories account for most
    families.
    """
    return comparisons.compute_concentration(annual_metrics(spark, data_dir))


def territory_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each territory's yearly rank by transfer and its change in rank.

    Ties share a rank. The change is relative to the territory's most recent earlier row with a
    non-null total.
    """
    return comparisons.compute_rank_changes(annual_metrics(spark, data_dir))


def territory_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each territory's transfers and extrapolate one year ahead.

    This is a simple baseline for the random forest forecast, covering territories with totals in
    at least two years. ``r2`` measures goodness of fit.
    """
    return comparisons.fit_linear_trends(annual_metrics(spark, data_dir))


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly percentiles of transfers, family counts and mean benefit.

    Returns one row per year and measure, covering the 10th to 99th percentiles. Each percentile is
    an observed value with a relative rank error of at most 0.001.
    """
    return sketches.estimate_measure_percentiles(annual_metrics(spark, data_dir))
