"""Territory comparisons by area, size and rank, and over time."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    lit,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from transfer_atlas.functions.bands import size_class
from transfer_atlas.functions.numeric import to_hundredths, sum_or_zero
from transfer_atlas.operators.annual import (
    ANNUAL_KEY,
    TERRITORY_KEY,
    history,
    filter_year,
    latest_year,
)
from transfer_atlas.operators.ordering import with_rank, with_running_sums
from transfer_atlas.operators.quantiles import compute_exact_quantiles
from transfer_atlas.operators.skew import broadcast_if_small, with_group_totals
from transfer_atlas.runtime import materialize

UNKNOWN = "unknown"
_ADDITIVE_MEASURES = ("total_value", "beneficiaries")


def roll_up_by_area(
    annual: DataFrame, territories: DataFrame, states: DataFrame
) -> DataFrame:
    """Roll up yearly territory counts, transfers and families by state, by region and overall.

    Each territory belongs to one state, so higher levels are summed from the small state aggregate.
    """
    sums = [sum_or_zero(measure).alias(measure) for measure in _ADDITIVE_MEASURES]
    state_totals = (
        annual.join(
            territories.select("territory_id", "state_id"), "territory_id", "left"
        )
        .groupBy("year", "state_id")
        .agg(count_distinct("territory_id").alias("territories"), *sums)
        .join(states, "state_id", "left")
    )
    area_cols = {
        "state": when(col("region_name").isNotNull(), col("state_id").cast("string")),
        "region": col("region_name"),
        "all": lit("all"),
    }
    return (
        state_totals.withColumns(area_cols)
        .unpivot(
            ["year", "territories", *_ADDITIVE_MEASURES],
            list(area_cols),
            "area_level",
            "area",
        )
        .groupBy("year", "area_level", coalesce("area", lit(UNKNOWN)).alias("area"))
        .agg(F.sum("territories").alias("territories"), *sums)
    )


def assign_size_classes(territories: DataFrame) -> DataFrame:
    """Return the size class of every registered territory with a valid population."""
    classified = territories.withColumn("size_class", size_class(col("population")))
    return classified.select("territory_id", "size_class").dropna()


def aggregate_by_size_class(annual: DataFrame, territories: DataFrame) -> DataFrame:
    """Aggregate transfers, families and median benefit by year and territory size class."""
    group_cols = ["year", "size_class"]
    classified = materialize(
        annual.join(assign_size_classes(territories), "territory_id", "left")
        .fillna({"size_class": UNKNOWN})
        .select(*group_cols, "territory_id", *_ADDITIVE_MEASURES, "avg_value")
    )
    totals = classified.groupBy(*group_cols).agg(
        count_distinct("territory_id").alias("territories"),
        *(sum_or_zero(measure).alias(measure) for measure in _ADDITIVE_MEASURES),
    )
    medians = compute_exact_quantiles(
        classified, "avg_value", {"median_avg_value": 0.5}, group_cols
    )
    return totals.join(medians, group_cols, "left")


def compare_coverage_with_state(annual: DataFrame, territories: DataFrame) -> DataFrame:
    """Compare families served per thousand residents in the latest year with the state's rate."""
    families = (
        filter_year(annual)
        .filter(col("beneficiaries").isNotNull())
        .groupBy("territory_id")
        .agg(F.max("beneficiaries").alias("beneficiaries"))
    )
    valid_territories = territories.filter(
        (col("population") > 0) & col("state_id").isNotNull()
    )
    columns = ["territory_id", "state_id", "beneficiaries", "population"]
    joined = materialize(
        families.join(valid_territories, "territory_id").select(*columns)
    )
    state_aggs = {
        "state_families": (F.sum, col("beneficiaries")),
        "state_population": (F.sum, col("population")),
    }
    return (
        with_group_totals(joined, ["state_id"], state_aggs, spread_by="territory_id")
        .select(
            *columns,
            (1000 * col("beneficiaries") / col("population")).alias("coverage"),
            (1000 * col("state_families") / col("state_population")).alias(
                "state_coverage"
            ),
        )
        .withColumn("coverage_ratio", try_divide("coverage", "state_coverage"))
    )


def summarise_yearly_growth(annual: DataFrame) -> DataFrame:
    """Count the territories that gained or lost families each year, with median growth rates."""
    rate_cols = ["beneficiary_growth_pct", "value_growth_pct"]
    growth = materialize(annual.select("year", *rate_cols))
    family_growth = col("beneficiary_growth_pct")
    counts = growth.groupBy("year").agg(
        count_if(family_growth > 0).alias("expanding"),
        count_if(family_growth < 0).alias("shrinking"),
        count_if(family_growth == 0).alias("steady"),
        count_if(family_growth.isNull()).alias("undetermined"),
    )
    unpivoted = growth.unpivot("year", rate_cols, "rate", "growth")
    medians = (
        compute_exact_quantiles(unpivoted, "growth", {"median": 0.5}, ["year", "rate"])
        .groupBy("year")
        .pivot("rate", rate_cols)
        .max("median")
        .withColumnsRenamed({rate: f"median_{rate}" for rate in rate_cols})
    )
    return counts.join(medians, "year", "left")


def decompose_yearly_change(annual: DataFrame) -> DataFrame:
    """Split the change in total transfers since the previous published year into five components.

    Where a territory has a positive total and family count in both years, the change in each factor
    is weighted by the mean of the other, so the family and benefit effects sum to the exact change.
    """
    yearly_totals = materialize(
        annual.groupBy("territory_id", "year").agg(
            *(F.sum(m).alias(m) for m in _ADDITIVE_MEASURES)
        )
    )
    # The unpartitioned window is safe because its input has one row per year.
    previous_year, next_year = (
        func("year").over(Window.orderBy("year")) for func in (lag, lead)
    )
    calendar = yearly_totals.select("year").distinct()
    calendar = calendar.withColumns(
        {"previous_year": previous_year, "next_year": next_year}
    )
    year_pairs = expr(
        "stack(2, year, previous_year, next_year, year) AS (later, earlier)"
    )
    period_aggs = {
        name: F.max(when(col("year") == col(period), col(measure)))
        for period, names in (("earlier", ("t0", "f0")), ("later", ("t1", "f1")))
        for name, measure in zip(names, _ADDITIVE_MEASURES)
    }
    is_decomposable = expr("t0 > 0 AND f0 > 0 AND t1 > 0 AND f1 > 0")
    components = {
        "family_effect": when(
            is_decomposable, expr("(f1 - f0) * (t1 / f1 + t0 / f0) / 2")
        ),
        "benefit_effect": when(
            is_decomposable, expr("(t1 / f1 - t0 / f0) * (f1 + f0) / 2")
        ),
        "entered": when(isnull("t0"), col("t1")),
        "exited": when(isnull("t1"), -col("t0")),
        "unexplained": when(is_decomposable, None).otherwise(expr("t1 - t0")),
    }
    return (
        yearly_totals.join(broadcast_if_small(calendar), "year")
        .select("*", year_pairs)
        .dropna(subset=["earlier", "later"])
        .groupBy("territory_id", "later", "earlier")
        .agg(*(value.alias(name) for name, value in period_aggs.items()))
        .groupBy(col("later").alias("year"), col("earlier").alias("previous_year"))
        .agg(*(sum_or_zero(value).alias(name) for name, value in components.items()))
        .select(
            "year",
            "previous_year",
            sum(map(col, components)).alias("change"),
            *components,
        )
    )


def find_growth_outliers(annual: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return rows whose growth is over ``iqr_multiplier`` IQRs outside that year's quartiles."""
    # Integer hundredths and an exact ratio stop rounding error from flagging rows on the threshold.
    ratio = Fraction(str(iqr_multiplier))
    growth = materialize(
        annual.filter(col("value_growth_pct").isNotNull()).select(
            *ANNUAL_KEY, "value_growth_pct"
        )
    ).withColumn("growth", to_hundredths("value_growth_pct"))
    quartiles = compute_exact_quantiles(
        growth, "growth", {"q1": 0.25, "q3": 0.75}, ["year"]
    )
    value = col("growth")
    q1 = col("q1")
    q3 = col("q3")
    scaled_iqr = (q3 - q1) * ratio.numerator
    direction = when((value - q3) * ratio.denominator > scaled_iqr, "up").when(
        (q1 - value) * ratio.denominator > scaled_iqr, "down"
    )
    return (
        growth.join(broadcast_if_small(quartiles), "year")
        .select(
            *ANNUAL_KEY,
            "value_growth_pct",
            (q1 / 100).alias("q1"),
            (q3 / 100).alias("q3"),
            direction.alias("direction"),
        )
        .filter(col("direction").isNotNull())
    )


def compute_concentration(annual: DataFrame) -> DataFrame:
    """Return each territory's share and cumulative share of latest-year families, largest first."""
    families = col("beneficiaries")
    served = (
        filter_year(annual).filter(families > 0).select(*TERRITORY_KEY, "beneficiaries")
    )
    ranked = with_running_sums(
        served,
        [families.desc(), *TERRITORY_KEY],
        {"position": lit(1), "running": families},
    )
    return ranked.withColumn("total", ranked.agg(F.max("running")).scalar()).select(
        *served.columns,
        "position",
        (families / col("total") * 100).alias("share_pct"),
        (col("running") / col("total") * 100).alias("cumulative_share_pct"),
    )


def compute_rank_changes(annual: DataFrame) -> DataFrame:
    """Rank territories by transfer total each year, with the change from their previous rank."""
    reported = annual.filter(col("total_value").isNotNull()).select(
        *ANNUAL_KEY, "total_value"
    )
    return (
        with_rank(reported, "total_value", by=["year"], spread_by="territory_id")
        .withColumnRenamed("rank", "value_rank")
        .withColumn("previous_rank", lag("value_rank").over(history()))
        .withColumn("places_gained", col("previous_rank") - col("value_rank"))
    )


def fit_linear_trends(annual: DataFrame) -> DataFrame:
    """Fit a least-squares line to each territory's totals and project it one year past the data."""
    has_variance = F.min("total_value") < F.max("total_value")
    trends = (
        annual.filter(col("total_value").isNotNull())
        .groupBy("territory_id")
        .agg(
            (F.min("year") < F.max("year")).alias("spans_years"),
            count("*").alias("points"),
            when(has_variance, regr_slope("total_value", "year"))
            .otherwise(0.0)
            .alias("slope"),
            when(has_variance, regr_r2("total_value", "year")).alias("r2"),
            avg("year").alias("mean_year"),
            avg("total_value").alias("mean_value"),
        )
        .filter("spans_years")
        .withColumn("projected_year", latest_year(annual) + 1)
    )
    offset_from_mean = col("slope") * (col("projected_year") - col("mean_year"))
    projected = (col("mean_value") + offset_from_mean).alias("projected_value")
    return trends.select(
        "territory_id", "points", "slope", "r2", "projected_year", projected
    )
