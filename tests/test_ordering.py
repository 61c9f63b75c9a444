"""Tests for ranks, running sums, quantiles and group totals on skewed data.

One hot key and one repeated value each account for about a third of the rows.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tests.support import to_spark_df
from transfer_atlas.operators import skew
from transfer_atlas.operators.ordering import with_rank, with_running_sums
from transfer_atlas.operators.quantiles import compute_exact_quantiles

pytestmark = pytest.mark.usefixtures("many_partitions")

FRACTIONS = {"least": 0.0, "low": 0.03, "middle": 0.5, "upper": 0.75, "most": 1.0}


@pytest.fixture(scope="module")
def table():
    rng, size = np.random.default_rng(0), 6000
    heavy_tailed = np.round(rng.standard_cauchy(size) * 100)
    dense = 1e6 + rng.integers(0, 500, size) / 1e6
    pdf = pd.DataFrame(
        {
            "id": np.arange(size),
            "key": np.where(rng.random(size) < 1 / 3, 0, rng.integers(1, 9, size)),
            "value": np.choose(
                rng.integers(3, size=size), [np.full(size, 7.0), heavy_tailed, dense]
            ),
        }
    )
    pdf.loc[0, "key"] = 99
    return pdf


def test_running_sums_carry_across_partitions(spark, table):
    sums = {"position": lit(1), "reached": col("key")}
    actual = with_running_sums(
        to_spark_df(spark, table), [desc("value"), "id"], sums
    ).toPandas()
    expected = table.sort_values(["value", "id"], ascending=[False, True])
    actual_sorted = actual.sort_values("position")
    assert actual_sorted["position"].tolist() == list(range(1, len(table) + 1))
    assert actual_sorted["id"].tolist() == expected["id"].tolist()
    assert actual_sorted["reached"].tolist() == expected["key"].cumsum().tolist()


@pytest.mark.parametrize("single_group", [False, True])
def test_ties_share_rank_across_partitions(spark, table, single_group):
    pdf = table.assign(key=0) if single_group else table
    actual = (
        with_rank(to_spark_df(spark, pdf), "value", ["key"], "id")
        .toPandas()
        .sort_values("id")
    )
    expected = pdf.groupby("key")["value"].rank(method="min", ascending=False)
    assert actual["rank"].tolist() == expected.tolist()


@pytest.mark.parametrize("bin_rows", [1_000_000, 3])
def test_quantiles_are_exact_for_any_bin_size(spark, table, bin_rows):
    actual = compute_exact_quantiles(
        to_spark_df(spark, table), "value", FRACTIONS, ["key"], bin_rows
    ).collect()
    assert len(actual) == table["key"].nunique()
    for key, *quantiles in actual:
        expected = np.quantile(
            table["value"][table["key"] == key], list(FRACTIONS.values())
        )
        assert quantiles == pytest.approx(expected, rel=1e-13)


def test_quantile_at_integer_position_is_not_interpolated(spark):
    df = spark.range(102).selectExpr("nullif(id, 101) / 3 AS value")
    assert compute_exact_quantiles(df, "value", {"cut": 0.07}).first().cut == 7 / 3


def test_all_null_groups_have_no_quantiles(spark):
    nulls_df = spark.range(5).selectExpr("id AS key", "double(NULL) AS value")
    assert (
        compute_exact_quantiles(nulls_df, "value", FRACTIONS, ["key"]).collect() == []
    )


def test_group_totals_are_added_to_every_row(spark, table):
    totals = {"sum": (F.sum, col("id")), "min": (F.min, col("id"))}
    actual = skew.with_group_totals(
        to_spark_df(spark, table), ["key"], totals, "id"
    ).toPandas()
    for name in totals:
        expected = table.groupby("key")["id"].transform(name)
        assert actual.sort_values("id")[name].tolist() == expected.tolist()


@pytest.mark.parametrize("excess", [0, 1])
def test_broadcast_hint_applies_only_within_row_limit(spark, excess):
    lookup_df = skew.broadcast_if_small(spark.range(skew.BROADCAST_ROW_LIMIT + excess))
    has_hint = "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()
    assert has_hint == (excess == 0)
