"""Data-quality reports on the raw indicators and on the tables built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    expr,
    forall,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from transfer_atlas.functions.numeric import (
    to_hundredths,
    money_sum,
    round_half_up,
    sum_or_zero,
)
from transfer_atlas.operators.annual import (
    ANNUAL_KEY,
    CELL_KEY,
    MEASURES,
    TERRITORY_KEY,
    has_annual_key,
    filter_programme_cells,
)
from transfer_atlas.operators.skew import with_group_totals
from transfer_atlas.operators.summary import mean_withdrawal_rate
from transfer_atlas.runtime import materialize
from transfer_atlas.settings import Programme

# A plausible monthly table has a mean withdrawal rate above this.
_MIN_MEAN_RATE_PCT = 90


def audit_row_outcomes(
    indicators: DataFrame, programme: Programme = Programme()
) -> DataFrame:
    """Count raw rows by outcome: used in the annual table, or the first reason for rejection."""
    checks = {
        "other_category": col("category") == programme.category,
        "null_key": has_annual_key(),
        "unlisted_indicator": col("indicator").isin(*programme.labels.values()),
        "no_value": col("value").isNotNull(),
    }
    reject_reason = coalesce(
        *(when(check, None).otherwise(name) for name, check in checks.items())
    )
    is_valid = col("fault").isNull()
    row_count = col("count")
    # One row per valid cell is used and the rest are duplicates, so a count per cell is enough.
    cell_key = [
        when(is_valid, col(column))
        for column in ("territory_name", "year", "indicator")
    ]
    cell_counts = (
        indicators.withColumn("fault", reject_reason)
        .groupBy("territory_id", "fault", *cell_key)
        .count()
    )
    outcome_counts = {
        **{name: when(col("fault") == name, row_count) for name in checks},
        "repeat": when(is_valid, row_count - 1),
        "used": when(is_valid, 1),
    }
    territory_counts = cell_counts.groupBy("territory_id").agg(
        *(F.sum(n).alias(name) for name, n in outcome_counts.items())
    )
    report = [
        struct(
            lit(outcome).alias("outcome"),
            sum_or_zero(outcome).alias("row_count"),
            F.count(when(col(outcome) > 0, col("territory_id"))).alias("territories"),
        )
        for outcome in outcome_counts
    ]
    return territory_counts.agg(array(*report).alias("report")).select(inline("report"))


def find_duplicate_cells(
    indicators: DataFrame, programme: Programme = Programme()
) -> DataFrame:
    """Return cells reported more than once, with their value range and the record that is kept."""
    value_counts = (
        filter_programme_cells(indicators, programme)
        .groupBy(*CELL_KEY, "value")
        .agg(
            F.count("*").alias("copies"),
            F.min(when(col("value").isNotNull(), col("line_no"))).alias("first_line"),
        )
    )
    cell_stats = value_counts.groupBy(*CELL_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("first_line").alias("kept_line_no"),
        min_by("value", "first_line").alias("kept_value"),
    )
    return cell_stats.filter(col("copies") > 1)


def find_year_gaps(annual: DataFrame) -> DataFrame:
    """Return missing year ranges in each territory's series, flagging those missing everywhere."""
    territory_years = annual.select("territory_id", "year").distinct()
    lagged_year = lag("year").over(Window.partitionBy("territory_id").orderBy("year"))
    previous_year = col("previous")
    current_year = col("year")
    published_years = annual.agg(collect_set("year")).scalar()
    is_unpublished = forall(
        "published", lambda year: (year <= previous_year) | (year >= current_year)
    )
    return (
        territory_years.withColumns(
            {"previous": lagged_year.cast("long"), "published": published_years}
        )
        .filter(current_year - previous_year > 1)
        .select(
            "territory_id",
            (previous_year + 1).cast("int").alias("first_missing"),
            (current_year - 1).alias("last_missing"),
            (current_year - previous_year - 1).try_cast("int").alias("missing_years"),
            is_unpublished.alias("missing_everywhere"),
        )
    )


def build_name_history(annual: DataFrame) -> DataFrame:
    """List each territory's names, flag the current one and count the IDs that share each name."""
    names = materialize(
        annual.groupBy(*TERRITORY_KEY).agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("years_used"),
        )
    )
    one, name = lit(1), col("territory_name")
    recency_key = struct(-col("last_year").cast("long"), -col("years_used"), name)
    name_aggs = {"ids_with_name": (F.sum, one)}
    id_aggs = {"names_of_id": (F.sum, one), "current": (F.min, recency_key)}
    with_id_counts = materialize(
        with_group_totals(names, ["territory_name"], name_aggs, "territory_id")
    )
    return with_group_totals(
        with_id_counts, ["territory_id"], id_aggs, "territory_name"
    ).select(
        *names.columns,
        (col("current.territory_name") == name).alias("is_current"),
        "names_of_id",
        "ids_with_name",
    )


def find_benefit_mismatches(annual: DataFrame, limit_pct: float = 10.0) -> DataFrame:
    """Return rows whose total per family is over ``limit_pct`` percent off the reported mean."""
    implied_avg = try_divide("total_value", "beneficiaries")
    return (
        annual.filter((col("beneficiaries") > 0) & (col("avg_value") > 0))
        .select(*ANNUAL_KEY, "avg_value", implied_avg.alias("implied_avg"))
        .withColumn(
            "deviation_pct",
            expr("try_divide(implied_avg - avg_value, avg_value) * 100"),
        )
        .filter(F.abs("deviation_pct") > limit_pct)
    )


def compute_allocation_drift(monthly: DataFrame) -> DataFrame:
    """Reconcile the sum of each year's monthly estimates against the published total."""
    sums = [
        money_sum(column).alias(column)
        for column in ("paid_est", "withdrawn_est", "gap")
    ]
    return (
        monthly.filter(col("total_value").isNotNull())
        .groupBy(*ANNUAL_KEY)
        .agg(F.max("total_value").alias("published"), *sums)
        .withColumn("published", round_half_up("published"))
        .withColumn(
            "drift", (to_hundredths("paid_est") - to_hundredths("published")) / 100.0
        )
    )


def _run_check(name: str, df: DataFrame, failure_condition: Column) -> DataFrame:
    return df.select(failure_condition.alias("fails")).agg(
        lit(name).alias("check_name"),
        F.count("*").alias("checked"),
        count_if("fails").alias("failed"),
    )


def run_acceptance_checks(
    annual: DataFrame, monthly: DataFrame, first_monthly_year: int
) -> DataFrame:
    """Check both tables for completeness and plausibility. Failures are reported, not raised."""
    rows_per_year = annual.groupBy("territory_id", "year").count()
    years_per_territory = rows_per_year.groupBy("territory_id").count()
    year_count = annual.agg(count_distinct("year")).scalar()
    months_per_row = annual.filter(col("year") >= first_monthly_year).join(
        monthly.groupBy(*ANNUAL_KEY).count(), list(ANNUAL_KEY), "left"
    )
    paid_months = monthly.filter(col("paid_est").isNotNull())
    mean_rate = monthly.agg(mean_withdrawal_rate().alias("rate"))
    count, rate = col("count"), col("rate")
    checks = [
        _run_check("one_row_per_year", rows_per_year, count > 1),
        _run_check("all_years", years_per_territory, count < year_count),
        _run_check(
            "all_indicators", annual, greatest(*(isnull(name) for name in MEASURES))
        ),
        _run_check("twelve_months", months_per_row, ~count.eqNullSafe(12)),
        _run_check(
            "withdrawn_within_paid", paid_months, col("withdrawn_est") > col("paid_est")
        ),
        _run_check(
            "mean_rate_above_90",
            mean_rate,
            rate.isNull() | (rate <= _MIN_MEAN_RATE_PCT),
        ),
    ]
    return reduce(DataFrame.unionByName, checks).withColumn(
        "passed", col("failed") == 0
    )
