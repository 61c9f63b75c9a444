"""Compare each query that can be expressed in SQL with its reference SQL."""

import pytest

from tests.support import assert_same_rows, run_reference_sql, get_physical_plan
from transfer_atlas.queries import discover_queries, sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(sql.names()))

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
ORDERED_QUERIES = {
    "available_years",
    "paid_vs_withdrawn_by_month",
    "risk_band_counts",
    "top_territories_by_gap",
    "top_territories_by_value",
    "yearly_transfer_trend",
}
# These queries sum unrounded doubles, so their last digits depend on summation order.
# All other queries must match exactly.
UNROUNDED_QUERIES = {
    "anomaly_features_scaled",
    "cluster_features",
    "cluster_features_scaled",
    "coverage_vs_state",
    "estimate_vs_observed",
    "expansion_by_year",
    "family_concentration",
    "naive_forecast_backtest",
    "seasonality_calibration",
    "size_class_comparison",
    "state_year_rollup",
    "stream_yearly_trend",
    "territory_trends",
    "transfer_change_breakdown",
    "yearly_transfer_trend",
}


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert not any(
        operator in get_physical_plan(result) for operator in UNSCALABLE_OPERATORS
    )
    assert_same_rows(
        result,
        run_reference_sql(name, data_dir),
        tolerance=1e-9 if name in UNROUNDED_QUERIES else 0.0,
        ordered=name in ORDERED_QUERIES,
    )
