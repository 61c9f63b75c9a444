"""Month-end ageing of balances that were released but not yet withdrawn."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    count,
    datediff,
    expr,
    last_day,
    lead,
    when,
)

from transfer_atlas.functions.numeric import sum_or_zero
from transfer_atlas.operators.partitions import dealt, estimate_partition_count
from transfer_atlas.operators.transactions import sum_cents, build_ledger

# Inclusive bounds of each age bucket, in days since release.
AGE_BUCKETS = {
    "cents_0_30": (0, 30),
    "cents_31_90": (31, 90),
    "cents_91_180": (91, 180),
    "cents_over_180": (181, math.inf),
}


def _compute_open_balance_periods(
    payments: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Return each positive payment ``balance`` with its ``since`` and ``until`` month ends.

    Withdrawals are pre-aggregated by month, so the window sorts few rows even for a hot payment.
    """
    payment_window = Window.partitionBy("payment_id").orderBy(asc_nulls_first("since"))
    valid_withdrawals = withdrawals.dropna(subset=["payment_id", "withdrawn_at"]).drop(
        "territory_id"
    )
    partitions = estimate_partition_count(payments, withdrawals)
    repartition_by_payment = partial(
        dealt, partitions=partitions, keys=["payment_id"], spread_by="entry_id"
    )
    columns = "payment_id", "territory_id", "released_at", "withdrawn_at"
    period_start = last_day(col("withdrawn_at").cast("date")).alias("since")
    return (
        build_ledger(
            payments, valid_withdrawals, *columns, arrange=repartition_by_payment
        )
        .groupBy("payment_id", "_salt", period_start)
        .agg(
            F.max("territory_id").alias("place"),
            F.max("released_at").alias("at"),
            *sum_cents(),
        )
        .repartition(partitions, "payment_id")
        .groupBy("payment_id", "since")
        .agg(F.max("place").alias("place"), F.max("at").alias("at"), *sum_cents())
        .select(
            F.max("place").over(payment_window).alias("territory_id"),
            F.max("at").over(payment_window).cast("date").alias("released_on"),
            F.sum(col("paid_cents") - col("withdrawn_cents"))
            .over(payment_window)
            .alias("balance"),
            "since",
            lead("since").over(payment_window).alias("until"),
        )
        .filter("balance > 0 AND territory_id IS NOT NULL")
    )


def compute_aged_balances(payments: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Return open payment counts and balances by age bucket per territory and ``month_end``.

    Balances are reported at the end of every month with a release. Only positive payments to a
    known territory and withdrawals with a date are included. An overdrawn payment does not offset
    other payments. Each payment is exploded only to the month ends at which it is open.
    """
    valid_payments = payments.filter("amount_cents > 0 AND territory_id IS NOT NULL")
    month_ends = valid_payments.agg(
        collect_set(last_day(col("released_at").cast("date")))
    ).scalar()
    is_open_sql = (
        "day >= greatest(released_on, since) AND (until IS NULL OR day < until)"
    )
    age_days = datediff("month_end", "released_on")
    balance = col("balance")
    bucket_sums = [
        sum_or_zero(when(age_days.between(*bounds), balance)).alias(name)
        for name, bounds in AGE_BUCKETS.items()
    ]
    return (
        _compute_open_balance_periods(valid_payments, withdrawals)
        .withColumn("closings", month_ends)
        .withColumn(
            "month_end", expr(f"explode(filter(closings, day -> {is_open_sql}))")
        )
        .groupBy("territory_id", "month_end")
        .agg(
            count("*").alias("open_payments"),
            F.sum(balance).alias("open_cents"),
            *bucket_sums,
        )
    )
