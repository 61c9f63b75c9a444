"""Tests for rounding, monetary and date expressions against exact arithmetic."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from transfer_atlas.functions.bands import risk_band, size_class
from transfer_atlas.functions.dates import whole_seconds_between
from transfer_atlas.functions.numeric import (
    exact_pct,
    log_bin,
    money_sum,
    round_half_up,
    uniform_hash,
)
from transfer_atlas.runtime import create_local_table
from transfer_atlas.settings import MonthlyRules

HIGH_PRECISION_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in create_local_table(spark, rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("places", [0, 2, 4])
def test_round_half_up_matches_decimal_rounding(spark, places):
    rng = np.random.default_rng(places)
    midpoints = (rng.integers(-(10**9), 10**9, 2000) + 0.5) / 10**places
    values = np.concatenate(
        [
            [2.675, 1.005, -2.675, -0.001, 0.0, 5e-324, 1e17, 1e307, -1.7e308],
            midpoints,
            np.nextafter(midpoints, np.inf),
            np.nextafter(midpoints, -np.inf),
            rng.normal(size=2000) * 10.0 ** rng.integers(-3, 17, 2000),
        ]
    ).tolist()
    expected = [
        float(HIGH_PRECISION_CONTEXT.quantize(Decimal(repr(v)), Decimal(10) ** -places))
        for v in values
    ]
    actual = evaluate(
        spark, round_half_up("x", places), "x double", [(value,) for value in values]
    )
    assert actual == expected
    assert all(math.copysign(1, value) == 1 for value in actual if value == 0)


def test_percentages_of_integers_are_exact(spark):
    pairs = [
        (18_399, 20_000),
        (-18_399, 20_000),
        (1, -20_000),
        (0, -5),
        (2**62, 2**62 + 1),
    ]
    pairs += [
        tuple(pair)
        for pair in np.random.default_rng(0).integers(1, 4000, (500, 2)).tolist()
    ]
    expected = [
        float(
            HIGH_PRECISION_CONTEXT.quantize(
                HIGH_PRECISION_CONTEXT.divide(100 * a, b), Decimal("0.01")
            )
        )
        for a, b in pairs
    ]
    rate = exact_pct(col("part"), col("whole"))
    assert evaluate(spark, rate, "part long, whole long", [*pairs, (1, 0)]) == [
        *expected,
        None,
    ]


def test_money_sum_is_exact_to_the_cent(spark):
    amounts = spark.range(30_001).selectExpr("if(id = 0, NULL, 0.1d) AS amount")
    assert amounts.agg(money_sum("amount")).first()[0] == 3000.0
    assert amounts.filter("amount IS NULL").agg(money_sum("amount")).first()[0] == 0.0


def test_log_bin_is_monotonic_for_extreme_values(spark):
    magnitudes = [0.0, 5e-324, 1e-9, 1.0, 1e8, 1e8 + 1, 3e8, 1e200, 1.7e308, math.inf]
    values = sorted([*magnitudes, *(-magnitude for magnitude in magnitudes)])
    bins = evaluate(
        spark, log_bin("x", 1024), "x double", [(value,) for value in values]
    )
    assert bins == sorted(bins)
    assert (
        bins[values.index(-1e200)] < bins[values.index(-3e8)] < bins[values.index(-1e8)]
    )


def test_hash_is_uniform_and_independent_of_partitioning(spark):
    def compute_hashes(num_partitions):
        ids = spark.range(20_000, numPartitions=num_partitions)
        return ids.select(uniform_hash("id", seed=1)).toArrow()[0].to_numpy()

    assert np.array_equal(compute_hashes(1), compute_hashes(7))
    assert np.abs(np.sort(compute_hashes(1)) - np.linspace(0, 1, 20_000)).max() < 0.015


def test_band_lower_bounds_are_inclusive(spark):
    rates = [(91.99,), (92.0,), (95.99,), (96.0,), (None,)]
    bands = evaluate(spark, risk_band(col("x"), MonthlyRules()), "x double", rates)
    assert bands == ["alto", "moderado", "moderado", "baixo", "baixo"]
    populations = [(None,), (0,), (19_999,), (20_000,), (100_000,)]
    classes = evaluate(spark, size_class(col("x")), "x long", populations)
    assert classes == [None, None, "small", "medium", "large"]


def test_durations_ignore_daylight_saving_time(spark):
    start = datetime(2022, 3, 13, 1, 0, 0, 900_000)
    rows = [(start, start + timedelta(hours=3, seconds=0.99))]
    seconds = whole_seconds_between(col("a"), col("b"))
    assert evaluate(spark, seconds, "a timestamp_ntz, b timestamp_ntz", rows) == [
        3 * 3600
    ]
