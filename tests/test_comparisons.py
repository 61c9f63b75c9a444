"""Tests for annual thresholds, ranks and trends against hand-calculated results."""

import pytest

from tests.support import collect_tuples
from transfer_atlas.operators.comparisons import (
    fit_linear_trends,
    compute_rank_changes,
    find_growth_outliers,
)
from transfer_atlas.operators.quality import find_benefit_mismatches, find_year_gaps
from transfer_atlas.runtime import create_local_table


def make_annual_df(spark, metric_columns, rows):
    """Build an annual DataFrame from (territory_id, year, *metric_values) tuples."""
    schema = ", ".join(
        [
            "territory_id long",
            "year int",
            *(f"{name} double" for name in metric_columns),
        ]
    )
    return create_local_table(spark, rows, schema).selectExpr(
        "*", "'Vila' AS territory_name"
    )


@pytest.mark.parametrize(
    "multiple, outliers",
    [(3, [(-0.51, "down")]), (2.9, [(-0.51, "down"), (0.9, "up")])],
)
def test_growth_at_threshold_is_not_an_outlier(spark, multiple, outliers):
    # The quartiles are 0.1 and 0.3; in double precision, 0.3 + 3 * (0.3 - 0.1) is just below 0.9.
    rows = [
        (territory_id, 2023, growth)
        for territory_id, growth in enumerate([-0.51, 0.1, 0.2, 0.3, 0.9, None])
    ]
    actual = find_growth_outliers(
        make_annual_df(spark, ["value_growth_pct"], rows), multiple
    )
    assert collect_tuples(actual, "value_growth_pct", "direction") == outliers


def test_benefit_mismatch_threshold_applies_in_both_directions(spark):
    totals = [(1, 2023, 1250.0), (2, 2023, 500.0), (3, 2023, 1000.0), (4, 2023, None)]
    rows = [*((*row, 10.0, 100.0) for row in totals), (5, 2023, 1.0, 0.0, 100.0)]
    annual = make_annual_df(spark, ["total_value", "beneficiaries", "avg_value"], rows)
    assert collect_tuples(find_benefit_mismatches(annual), "deviation_pct") == [
        (-50.0,),
        (25.0,),
    ]
    assert collect_tuples(
        find_benefit_mismatches(annual, limit_pct=25), "deviation_pct"
    ) == [(-50.0,)]


def test_rank_change_is_relative_to_previous_ranked_year(spark):
    rows = [
        (1, 2020, 9.0),
        (2, 2020, 9.0),
        (3, 2020, 1.0),
        (3, 2021, None),
        (3, 2023, 5.0),
    ]
    ranks = compute_rank_changes(make_annual_df(spark, ["total_value"], rows))
    assert collect_tuples(
        ranks, "territory_id", "year", "value_rank", "places_gained"
    ) == [
        (1, 2020, 1, None),
        (2, 2020, 1, None),
        (3, 2020, 3, None),
        (3, 2023, 1, 2),
    ]


def test_year_gaps_are_accounted_for_in_trends_and_reported(spark):
    rows = [
        (1, 2015, 10.0),
        (1, 2016, 12.0),
        (1, 2020, 20.0),
        (2, 2020, 0.1),
        (2, 2023, 0.1),
    ]
    annual = make_annual_df(spark, ["total_value"], [*rows, (3, 2018, 5.0)])
    rising_trend, flat_trend = collect_tuples(fit_linear_trends(annual))
    assert rising_trend == pytest.approx((1, 3, 2.0, 1.0, 2024, 28.0))
    assert flat_trend == (2, 2, 0.0, None, 2024, 0.1)
    assert collect_tuples(find_year_gaps(annual)) == [
        (1, 2017, 2019, 3, False),
        (2, 2021, 2022, 2, True),
    ]
