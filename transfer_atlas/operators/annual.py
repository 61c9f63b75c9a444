"""The annual table: one row per territory, name and year, with growth rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    last,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from transfer_atlas.functions.numeric import round_half_up
from transfer_atlas.operators.partitions import (
    dealt,
    has_hot_key,
    estimate_partition_count,
)
from transfer_atlas.settings import Programme

TERRITORY_KEY = ("territory_id", "territory_name")
ANNUAL_KEY = (*TERRITORY_KEY, "year")
CELL_KEY = (*ANNUAL_KEY, "indicator")
MEASURES = ("total_value", "beneficiaries", "avg_value")


def history() -> WindowSpec:
    """Return a window over a territory's annual rows, ordered across renames and missing years.

    It is only used after the pivot, where even the most skewed territory has just one row per
    year and name.
    """
    return Window.partitionBy("territory_id").orderBy("year", "territory_name")


def has_annual_key() -> Column:
    """Return a condition that is true when territory ID, name and year are all non-null."""
    has_id, has_name, has_year = (col(column).isNotNull() for column in ANNUAL_KEY)
    return has_id & has_name & has_year


def filter_programme_cells(df: DataFrame, programme: Programme) -> DataFrame:
    """Keep the programme's indicator rows that have a complete key, even if the value is null."""
    return df.filter(
        (col("category") == programme.category)
        & col("indicator").isin(*programme.labels.values())
        & has_annual_key()
    )


def annual_figures(
    indicators: DataFrame, programme: Programme = Programme()
) -> DataFrame:
    """Pivot the three indicators into columns, resolving duplicates by lowest line number.

    Conditional aggregates need one shuffle where ``pivot`` takes two, and they combine on the
    map side, so each task emits a single row per key however many duplicates it reads.
    """
    first_values = [
        min_by("value", when(col("indicator") == label, col("line_no"))).alias(measure)
        for measure, label in programme.labels.items()
    ]
    reported = filter_programme_cells(indicators, programme).filter(
        col("value").isNotNull()
    )
    return reported.groupBy(*ANNUAL_KEY).agg(*first_values)


def with_growth(
    df: DataFrame,
    value_col: str = "total_value",
    beneficiaries_col: str = "beneficiaries",
) -> DataFrame:
    """Add percentage growth in transfers and families relative to the territory's previous row."""
    source_cols = {
        "value_growth_pct": value_col,
        "beneficiary_growth_pct": beneficiaries_col,
    }
    window = history()
    lag_cols = {
        f"previous_{name}": lag(name).over(window) for name in source_cols.values()
    }
    growth_rates = [
        round_half_up(
            f"try_divide({name} - previous_{name}, previous_{name}) * 100"
        ).alias(growth_col)
        for growth_col, name in source_cols.items()
    ]
    return df.withColumns(lag_cols).select(*df.columns, *growth_rates)


def annual_table(
    indicators: DataFrame, programme: Programme = Programme()
) -> DataFrame:
    """Build the annual table from long-format indicators."""
    return with_growth(annual_figures(indicators, programme))


def with_forward_filled_growth(annual: DataFrame) -> DataFrame:
    """Compute growth on forward-filled values, so that nulls do not mask a later change."""
    running_window = history().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = annual.select(
        *ANNUAL_KEY,
        last("total_value", ignorenulls=True)
        .over(running_window)
        .alias("filled_value"),
        last("beneficiaries", ignorenulls=True)
        .over(running_window)
        .alias("filled_beneficiaries"),
    )
    return with_growth(filled, "filled_value", "filled_beneficiaries")


def collect_indicator_lists(indicators: DataFrame) -> DataFrame:
    """Collect all indicators, regardless of label, into a list per programme, territory and year.

    Most rows are shuffled only once. Rows with hot keys are first salted and partially
    deduplicated across many tasks.
    """
    indicator_struct = struct("indicator", "value")
    first_value = min_by("value", "line_no").alias("value")
    valid_rows = indicators.filter(has_annual_key()).dropna(
        subset=["category", "indicator", "value"]
    )
    partitions = estimate_partition_count(indicators)
    is_hot = has_hot_key(valid_rows, partitions, ["category", *ANNUAL_KEY])
    pre_aggregated = (
        dealt(valid_rows.filter(is_hot), partitions, ["category", *CELL_KEY], "line_no")
        .groupBy("category", *CELL_KEY, "_salt")
        .agg(first_value, F.min("line_no").alias("line_no"))
        .drop("_salt")
    )
    return (
        valid_rows.filter(~is_hot)
        .select(pre_aggregated.columns)
        .unionByName(pre_aggregated)
        # Repartition first: map-side list aggregation saves nothing and costs a sort.
        .repartition(partitions, "category", *ANNUAL_KEY)
        .groupBy("category", *CELL_KEY)
        .agg(first_value)
        .groupBy("category", *ANNUAL_KEY)
        .agg(sort_array(collect_list(indicator_struct)).alias("indicators"))
    )


def latest_year(df: DataFrame) -> Column:
    """Return the latest year as a scalar subquery that Spark can push down into a scan."""
    return df.agg(F.max("year")).scalar()


def resolve_year(annual: DataFrame, year: int | None) -> Column:
    """Return ``year`` as a column, defaulting to the latest year in the annual table."""
    return latest_year(annual) if year is None else lit(year)


def filter_year(df: DataFrame, year: int | None = None) -> DataFrame:
    """Filter to one year, defaulting to the latest in ``df``."""
    return df.filter(col("year") == resolve_year(df, year))
