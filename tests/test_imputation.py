"""Tests for imputation of missing totals against a dense least-squares fit."""

import numpy as np
import pandas as pd
import pytest

from tests.support import run_reference_sql, collect_tuples
from transfer_atlas.models.imputation import impute_totals
from transfer_atlas.operators.annual import ANNUAL_KEY
from transfer_atlas.queries.quality import missing_total_imputation
from transfer_atlas.runtime import create_local_table

SCHEMA = "territory_id bigint, territory_name string, year int, total_value double"


def test_imputed_values_match_least_squares(spark, panel_dir):
    annual = (
        run_reference_sql("annual_metrics", panel_dir)
        .to_pandas()
        .sort_values(list(ANNUAL_KEY))
    )
    design_matrix = pd.get_dummies(
        annual[["territory_id", "year"]].astype(str)
    ).to_numpy(dtype=float)
    observed = annual["total_value"] > 0
    missing = annual["total_value"].isna()
    effects = np.linalg.lstsq(
        design_matrix[observed], np.log(annual["total_value"][observed])
    )[0]
    observation_counts = observed.groupby(annual["territory_id"]).transform("sum")[
        missing
    ]
    expected = np.where(
        observation_counts > 0, np.exp(design_matrix[missing] @ effects), np.nan
    )

    actual = (
        missing_total_imputation(spark, panel_dir)
        .toPandas()
        .sort_values(list(ANNUAL_KEY))
    )
    assert actual["observations"].tolist() == observation_counts.tolist()
    assert actual["imputed_value"].to_numpy() == pytest.approx(
        expected, rel=1e-9, nan_ok=True
    )


def test_imputes_only_when_observations_connect_territory_and_year(spark):
    series = {
        1: {2001: 10.0, 2002: 20.0, 2003: None, 2004: None, 2010: None},
        2: {2001: -5.0, 2002: 100.0, 2003: 300.0, 2004: 0.0},
        3: {2001: None, 2010: 7.0},
        4: {2002: None},
    }
    rows = [
        (territory_id, "Vila", *year_total)
        for territory_id in series
        for year_total in series[territory_id].items()
    ]
    estimates = impute_totals(create_local_table(spark, rows, SCHEMA)).drop(
        "territory_name"
    )
    assert collect_tuples(estimates) == [
        (1, 2003, 2, pytest.approx(60.0)),
        (1, 2004, 2, None),
        (1, 2010, 2, None),
        (3, 2001, 1, None),
        (4, 2002, 0, None),
    ]


def test_all_null_totals_remain_null(spark):
    null_totals = create_local_table(spark, [(1, "Vila", 2001, None)], SCHEMA)
    assert collect_tuples(impute_totals(null_totals)) == [(1, "Vila", 2001, 0, None)]


@pytest.mark.parametrize("series_length", [2, 40, 3500])
def test_imputes_across_overlapping_series_spanning_thousands_of_years(
    spark, series_length
):
    year_factors = np.random.default_rng(0).uniform(1, 9, 7000).tolist()
    rows = [
        (start_year, "Vila", year, (start_year + 5) * year_factors[year])
        for start_year in range(0, 3499, series_length - 1)
        for year in range(start_year, start_year + series_length)
    ]
    incomplete_series = [
        (-1, "Vila", 0, 3 * year_factors[0]),
        (-1, "Vila", 3499, None),
        (-1, "Vila", -9, None),
    ]
    estimates = impute_totals(
        create_local_table(spark, rows + incomplete_series, SCHEMA)
    )
    expected = [(-9, None), (3499, pytest.approx(3 * year_factors[3499], rel=1e-9))]
    assert collect_tuples(estimates, "year", "imputed_value") == expected


def test_noisy_series_over_thousands_of_years_match_least_squares(spark):
    rng = np.random.default_rng(1)
    lengths = [2500, 2500, 100, *[8] * 30]
    observed = np.array([rng.permutation(3600) < length for length in lengths])
    observed = np.vstack([observed, observed[2:5]])[:, observed.any(axis=0)]
    log_totals = rng.normal(size=observed.shape) * observed
    # Eliminate the year effects instead, leaving a small dense system in the territory effects.
    weights = observed / observed.sum(axis=0)
    year_means = log_totals.sum(axis=0) / observed.sum(axis=0)
    normal_matrix = np.diag(observed.sum(axis=1)) - weights @ observed.T
    territory_effects = np.linalg.lstsq(
        normal_matrix, log_totals.sum(axis=1) - observed @ year_means, rcond=1e-10
    )[0]
    expected = np.exp(territory_effects[3] + year_means - territory_effects @ weights)[
        ~observed[3]
    ]

    cells = np.argwhere(observed | (np.arange(len(observed)) == 3)[:, None]).tolist()
    rows = [
        (i, "Vila", j, np.exp(log_totals[i, j]) if observed[i, j] else None)
        for i, j in cells
    ]
    actual = (
        impute_totals(create_local_table(spark, rows, SCHEMA))
        .toPandas()
        .sort_values("year")
    )
    assert observed.shape[1] > 3000
    assert actual["imputed_value"].to_numpy() == pytest.approx(expected, rel=1e-9)
