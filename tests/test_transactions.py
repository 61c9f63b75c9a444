"""Tests for payments and withdrawals: hand-computed cases and a heavily skewed payment key."""

from datetime import date, timedelta

import pytest

from tests.support import collect_tuples
from transfer_atlas.operators.families import compute_turnover
from transfer_atlas.operators.transactions import (
    reconcile_payments,
    compute_withdrawal_delays,
)
from transfer_atlas.queries import streams, transactions
from transfer_atlas.runtime import create_local_table


def test_settlement_assigns_first_matching_status(spark, awkward_dir):
    settlements = transactions.payment_settlement(spark, awkward_dir)
    statuses = dict(collect_tuples(settlements, "payment_id", "status"))
    assert [statuses[payment_id] for payment_id in (404, 6, 8, 4, 1, 5, 7)] == [
        "no_payment",
        "not_payable",
        "not_payable",
        "unclaimed",
        "partial",
        "settled",
        "overdrawn",
    ]


def test_streak_spans_year_boundary_but_not_missing_month(spark, awkward_dir):
    def get_streaks(min_months):
        streaks = transactions.high_risk_streaks(spark, awkward_dir, min_months)
        return collect_tuples(streaks.filter("territory_id = 1").drop("territory_id"))

    cross_year_streak = (date(2021, 12, 1), date(2022, 1, 1), 2, 1300, 20.0)
    assert get_streaks(2) == [cross_year_streak]
    assert get_streaks(1) == [
        cross_year_streak,
        (date(2022, 3, 1), date(2022, 3, 1), 1, 1000, 0.0),
    ]


def test_turnover_counts_new_continuing_leaving_and_returning_families(spark):
    amounts = {
        date(2021, 11, 1): 5,
        date(2021, 12, 1): 5,
        date(2022, 1, 1): 0,
        date(2022, 3, 1): 5,
    }
    schema = "territory_id long, family_id long, ref_month date, amount_cents long"
    turnover = compute_turnover(
        create_local_table(
            spark, [(1, 100, *payment) for payment in amounts.items()], schema
        )
    )
    assert collect_tuples(
        turnover, "year", "month", "new", "continuing", "returned", "leaving"
    ) == [
        (2021, 11, 1, 0, 0, 0),
        (2021, 12, 0, 1, 0, 1),
        (2022, 3, 0, 0, 1, None),
    ]


@pytest.mark.parametrize(
    "days, unclaimed",
    [(29, [2, 3, 4, 5, 10, 11]), (30, [3, 4, 5, 10, 11]), (31, [4, 5, 10, 11])],
)
def test_claim_period_bounds_are_inclusive(spark, awkward_dir, days, unclaimed):
    result = streams.stream_unclaimed_payments(
        spark, awkward_dir, period=timedelta(days=days)
    )
    assert [
        payment_id for payment_id, in collect_tuples(result, "payment_id")
    ] == unclaimed


def test_reconciliation_and_delays_use_all_withdrawals_of_skewed_payment(spark):
    released_at = "TIMESTAMP_NTZ '2023-06-01 12:00:00'"
    common_columns = (
        "1L AS payment_id",
        "7L AS territory_id",
        "DATE '2023-06-01' AS ref_month",
    )
    payments = spark.range(50_000).selectExpr(
        *common_columns, f"{released_at} AS released_at", "500L AS amount_cents"
    )
    withdrawals = spark.range(200_000).selectExpr(
        *common_columns,
        "id % 100000 AS withdrawal_id",
        f"{released_at} + (withdrawal_id * 10 - 499997) * INTERVAL 1 SECOND AS withdrawn_at",
        "2L AS amount_cents",
    )
    totals = collect_tuples(
        reconcile_payments(payments, withdrawals).drop("first_withdrawn_on")
    )
    assert totals == [(1, 7, 500, 100_000, 200_000, "overdrawn")]
    assert collect_tuples(compute_withdrawal_delays(payments, withdrawals)) == [
        (1, 7, 3)
    ]
