"""Tests that approximate queries match exact results within their error bounds."""

import numpy as np
import pytest

from tests.support import run_reference_sql, collect_tuples
from transfer_atlas.operators.sketches import estimate_distinct_families
from transfer_atlas.queries import comparisons, quality, transactions


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(estimates, exact, count_cols):
    join_keys = [column for column in estimates.columns if column not in count_cols]
    joined = estimates.toPandas().merge(
        exact.to_pandas(), "outer", join_keys, suffixes=("", "_exact")
    )
    assert len(joined) == len(exact) > 0
    for count_col in count_cols:
        expected = joined[f"{count_col}_exact"]
        assert (
            (joined[count_col] - expected).abs() <= np.maximum(0.05 * expected, 2)
        ).all()


def assert_rank_close(values, estimate, quantile, error):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= error * len(values) + 1


def test_approx_coverage_counts_within_error_bound(spark, data_dir):
    exact = run_reference_sql("exact_coverage_counts", data_dir)
    assert_counts_close(
        quality.approx_coverage_counts(spark, data_dir), exact, ["territories"]
    )


def test_approx_distinct_families_within_error_bound(spark, data_dir):
    estimates = transactions.approx_distinct_families(spark, data_dir)
    exact = run_reference_sql("exact_distinct_families", data_dir)
    assert_counts_close(estimates, exact, ["families", "families_12m"])


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    payments = spark.range(300_000).selectExpr(
        "1L AS territory_id",
        "id % 200000 AS family_id",
        "make_date(2023, 1 + int(id / 150000), 1) AS ref_month",
    )
    baseline = collect_tuples(
        estimate_distinct_families(payments), "month", "families", "families_12m"
    )
    assert baseline[1] == pytest.approx((2, 150_000, 200_000), rel=0.05)
    duplicated_df = payments.union(payments).repartition(5)
    assert (
        collect_tuples(
            estimate_distinct_families(duplicated_df),
            "month",
            "families",
            "families_12m",
        )
        == baseline
    )


def test_indicator_percentiles(spark, data_dir):
    measures = ["total_value", "beneficiaries", "avg_value"]
    values = (
        run_reference_sql("annual_metrics", data_dir)
        .to_pandas()
        .melt("year", measures)
        .dropna()
    )
    groups = values.groupby(["year", "variable"])["value"]
    rows = comparisons.approx_indicator_quantiles(spark, data_dir).collect()
    assert {
        (row.year, row.measure): row.value_count for row in rows
    } == groups.size().to_dict()
    for row in rows:
        for percentile in (10, 25, 50, 75, 90, 99):
            group = groups.get_group((row.year, row.measure))
            assert_rank_close(
                group, row[f"p{percentile}"], percentile / 100, error=0.005
            )


def test_delay_percentiles(spark, data_dir):
    delays = run_reference_sql("exact_withdrawal_delays", data_dir).to_pandas()
    groups = delays.groupby("territory_id")["delay_seconds"]
    rows = transactions.approx_withdrawal_delays(spark, data_dir).collect()
    assert {
        row.territory_id: row.payment_count for row in rows
    } == groups.size().to_dict()
    for row in rows:
        for percentile in (50, 90, 99):
            group = groups.get_group(row.territory_id)
            assert_rank_close(
                group, row[f"p{percentile}_seconds"], percentile / 100, error=0.01
            )
