"""Tests that partition sizes and shuffles stay bounded as input tables grow."""

import pytest

from tests import awkward
from tests.support import (
    PROGRAMME,
    TOTAL,
    assert_same_rows,
    run_reference_sql,
    with_line_numbers,
    write_tables,
)
from transfer_atlas.operators import partitions, skew
from transfer_atlas.operators.annual import ANNUAL_KEY
from transfer_atlas.operators.repair import repair_indicators
from transfer_atlas.queries import discover_queries
from transfer_atlas.sources.inputs import INDICATORS, PAYMENTS, TERRITORIES, WITHDRAWALS


def get_explain_output(df, capsys):
    df.explain()
    return capsys.readouterr().out


def find_shuffles_by(column, plan):
    return [
        line
        for line in plan.splitlines()
        if "Exchange hash" in line and f"{column}#" in line
    ]


def test_repair_with_large_lookup_table_avoids_name_shuffle_and_sort_merge_join(
    spark, awkward_dir, as_if_large, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 1)
    input_dfs = (table.read(spark, awkward_dir) for table in (INDICATORS, TERRITORIES))
    plan = get_explain_output(repair_indicators(*input_dfs), capsys)
    assert not find_shuffles_by("plain_name", plan) and "SortMergeJoin" not in plan
    repaired = discover_queries()["indicator_repair"](spark, awkward_dir)
    assert_same_rows(repaired, run_reference_sql("indicator_repair", awkward_dir))


def test_wide_indicators_partition_count_scales_with_rows(
    spark, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        partitions, "TASK_ROWS", INDICATORS.read(spark, awkward_dir).count() / 70.5
    )
    wide_df = discover_queries()["all_indicators_wide"](spark, awkward_dir)
    num_partitions = max(71, spark.sparkContext.defaultParallelism)
    shuffles = find_shuffles_by("category", get_explain_output(wide_df, capsys))
    assert [f", {num_partitions})" in shuffle for shuffle in shuffles] == [True, True]
    assert_same_rows(wide_df, run_reference_sql("all_indicators_wide", awkward_dir))


def test_wide_indicators_use_one_shuffle_without_hot_keys(spark, awkward_dir, capsys):
    plan = get_explain_output(
        discover_queries()["all_indicators_wide"](spark, awkward_dir), capsys
    )
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 1)


def test_only_hot_key_bucket_is_shuffled_twice(spark, tmp_path, monkeypatch, capsys):
    # Synthetic skew: one key accounts for 20% of the rows.
    unique_rows = [(code, "Vila", 2021, PROGRAMME, TOTAL, 1.0) for code in range(4000)]
    hot_key_rows = [
        (-1, "Capital", 2021, PROGRAMME, TOTAL, 1000.0 - i) for i in range(1000)
    ]
    data_dir = write_tables(
        tmp_path, indicator_rows=with_line_numbers(unique_rows + hot_key_rows)
    )
    monkeypatch.setattr(partitions, "TASK_ROWS", 500)
    df = INDICATORS.read(spark, data_dir)
    hot_df = df.filter(
        partitions.has_hot_key(df, partitions.estimate_partition_count(df), ANNUAL_KEY)
    )
    assert hot_df.filter("territory_id = -1").count() == 1000 and hot_df.count() < 1050
    wide_df = discover_queries()["all_indicators_wide"](spark, data_dir)
    assert len(find_shuffles_by("_salt", get_explain_output(wide_df, capsys))) == 1
    assert_same_rows(wide_df, run_reference_sql("all_indicators_wide", data_dir))


@pytest.mark.parametrize(
    "task_rows", [4, 50, 400_000], ids=["all hot", "some hot", "none hot"]
)
def test_wide_indicators_deduplicate_edge_case_rows(
    spark, awkward_dir, tmp_path, monkeypatch, task_rows
):
    monkeypatch.setattr(partitions, "TASK_ROWS", task_rows)
    data_dir = write_tables(tmp_path, indicator_rows=awkward.INDICATOR_ROWS * 2)
    wide_df = discover_queries()["all_indicators_wide"](spark, data_dir)
    assert_same_rows(wide_df, run_reference_sql("all_indicators_wide", awkward_dir))


def test_open_balances_partition_count_scales_with_rows(
    spark, awkward_dir, monkeypatch, capsys
):
    valid_payments = PAYMENTS.read(spark, awkward_dir).filter(
        "amount_cents > 0 AND territory_id IS NOT NULL"
    )
    row_count = valid_payments.count() + WITHDRAWALS.read(spark, awkward_dir).count()
    monkeypatch.setattr(partitions, "TASK_ROWS", row_count / 70.5)
    balances = discover_queries()["open_balance_ageing"](spark, awkward_dir)
    num_partitions = max(71, spark.sparkContext.defaultParallelism)
    shuffles = find_shuffles_by("payment_id", get_explain_output(balances, capsys))
    assert [f", {num_partitions})" in shuffle for shuffle in shuffles] == [True, True]
    assert_same_rows(balances, run_reference_sql("open_balance_ageing", awkward_dir))
