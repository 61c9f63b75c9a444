"""Tests for the annual and monthly tables: hand-computed results and physical plans."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    FAMILIES,
    PROGRAMME,
    TOTAL,
    with_line_numbers,
    get_physical_plan,
    collect_tuples,
)
from transfer_atlas.models.segmentation import build_territory_features
from transfer_atlas.operators.annual import annual_table, with_forward_filled_growth
from transfer_atlas.operators.monthly import (
    build_monthly_table,
    filter_recent_or_last_years,
)
from transfer_atlas.operators.summary import summarise
from transfer_atlas.queries import dashboard, tables
from transfer_atlas.runtime import create_local_table
from transfer_atlas.settings import MonthlyRules, Programme
from transfer_atlas.sources.outputs import LOADED_ROWS


def make_annual_table(spark, totals, programme=Programme()):
    """Build the annual table from (code, name, year, total) tuples."""
    rows = [
        (code, name, year, PROGRAMME, TOTAL, total)
        for code, name, year, total in totals
    ]
    rows += [
        (code, name, year, PROGRAMME, FAMILIES, 10.0) for code, name, year, _ in totals
    ]
    return annual_table(
        create_local_table(spark, with_line_numbers(rows), LOADED_ROWS.schema),
        programme,
    )


def growth(annual):
    return [rate for _, rate in collect_tuples(annual, "year", "value_growth_pct")]


def test_growth_uses_previous_row_across_year_gaps_and_renames(spark):
    annual = make_annual_table(
        spark, [(1, "Velha", 2021, 100.0), (1, "Nova", 2023, 150.0)]
    )
    assert growth(annual) == [None, 50.0]


def test_growth_handles_null_and_zero_totals_with_and_without_forward_fill(spark):
    totals = [10.0, None, 12.0, 15.0, 0.0, 5.0]
    annual = make_annual_table(
        spark, [(1, "Alfa", 2010 + i, total) for i, total in enumerate(totals)]
    )
    assert growth(annual) == [None, None, None, 25.0, -100.0, None]
    assert growth(with_forward_filled_growth(annual)) == [
        None,
        0.0,
        20.0,
        25.0,
        -100.0,
        None,
    ]


def test_programme_labels_and_category_are_configurable(spark):
    rows = [(1, "Alfa", 2023, 5.0)]
    swapped = Programme(total_label=FAMILIES, families_label=TOTAL)
    assert collect_tuples(
        make_annual_table(spark, rows, swapped), "total_value", "beneficiaries"
    ) == [(10.0, 5.0)]
    assert make_annual_table(spark, rows, Programme(category="Outro")).isEmpty()


def test_monthly_metrics_use_rounded_intermediate_values(spark):
    monthly = build_monthly_table(
        make_annual_table(spark, [(-3, "A", 2020, 800.0), (-3, "A", 2021, 1000.0)])
    )
    columns = (
        "month",
        "value_growth_pct",
        "paid_est",
        "withdrawal_factor",
        "withdrawn_est",
        "gap",
    )
    months = collect_tuples(monthly, *columns, "beneficiaries_est")
    assert len(months) == 12
    assert months[0] == (1, 25.0, 80.0, 0.96, 76.8, 3.2, 10.0)
    assert months[2] == (3, 25.0, 83.33, 0.98, 81.66, 1.67, 10.0)
    assert months[11] == (12, 25.0, 87.5, 1.0, 87.5, 0.0, 11.0)


def test_first_year_and_risk_thresholds_are_configurable(spark):
    annual = make_annual_table(spark, [(7, "Alfa", 2015, 1200.0)])
    assert build_monthly_table(annual).isEmpty()
    rules = replace(MonthlyRules(), first_year=2015, high_risk_below_pct=95.0)
    bands = [
        band
        for _, band in collect_tuples(
            build_monthly_table(annual, rules), "month", "risk_band"
        )
    ]
    assert bands == ["alto"] * 3 + ["moderado"] + ["baixo"] * 8


def test_summarises_state_sized_dataset(spark):
    years = [year for year in range(2004, 2024) if year != 2022]
    rows = [
        (code, f"Vila {code}", year, 1e6 + code)
        for code in range(102)
        for year in years
    ]
    annual = make_annual_table(spark, rows)
    summary = summarise(annual, build_monthly_table(annual))
    assert collect_tuples(summary) == [
        (19, 102, 2023, "Vila 101", 1_000_101.0, 2448, 98.56)
    ]


def test_withdrawal_features_are_averaged_over_all_recent_years(spark):
    total = 354_046_235.0
    annual = make_annual_table(
        spark, [(6, "Capital", 2021, total / 7.0268), (6, "Capital", 2023, total)]
    )
    features = build_territory_features(annual, build_monthly_table(annual)).first()
    assert (features.value_growth_pct, features.avg_rate) == (602.68, 99.75)
    assert features.avg_gap == pytest.approx(40443.15, abs=0.02)


def test_territory_without_recent_data_falls_back_to_latest_year(spark):
    years = {1: (2010, 2011), 2: (2020, 2021, 2023)}
    annual = make_annual_table(
        spark, [(code, "A", year, 1.0) for code in years for year in years[code]]
    )
    filtered_rows = collect_tuples(
        filter_recent_or_last_years(annual), "territory_id", "year"
    )
    assert filtered_rows == [(1, 2011), (2, 2021), (2, 2023)]


def test_monthly_plan_has_two_shuffles_and_no_join(spark, tiny_dir):
    plan = get_physical_plan(tables.monthly_metrics(spark, tiny_dir))
    assert plan.count("Exchange") == 2
    assert "partial_min_by" in plan
    assert not any(operator in plan for operator in ("Join", "Python", "SortAggregate"))


def test_year_filter_is_pushed_down_to_scan(spark, tiny_dir):
    plan = get_physical_plan(
        dashboard.top_territories_by_value(spark, tiny_dir, year=2021)
    )
    assert (
        "EqualTo(ano,2021)" in plan and f"EqualTo(social_categoria,{PROGRAMME})" in plan
    )
    assert "TakeOrderedAndProject" in plan
    assert "lag(" not in plan


def test_deduplicates_a_million_rows_with_the_same_key(spark):
    df = spark.range(1_000_000).select(
        (1_000_000 - col("id")).alias("line_no"),
        lit(1).alias("territory_id"),
        lit("Capital").alias("territory_name"),
        lit(2023).alias("year"),
        lit(PROGRAMME).alias("category"),
        lit(TOTAL).alias("indicator"),
        col("id").cast("double").alias("value"),
    )
    assert collect_tuples(annual_table(df), "total_value") == [(999_999.0,)]
