"""Payment and withdrawal metrics: the observed counterparts of the monthly table's estimates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    make_date,
    month,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from transfer_atlas.functions.bands import HIGH_RISK, risk_band
from transfer_atlas.functions.dates import month_index, whole_seconds_between
from transfer_atlas.functions.numeric import exact_pct, sum_or_zero
from transfer_atlas.operators.monthly import seasonal_weight
from transfer_atlas.operators.skew import salt
from transfer_atlas.runtime import materialize
from transfer_atlas.settings import MonthlyRules, Programme

OBSERVED_KEY = ("territory_id", "year", "month")

# Number of salt buckets used when joining a payment to its individual withdrawals.
_WITHDRAWAL_SALT_BUCKETS = 64


def with_period(transactions: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of each transaction's reference month."""
    return transactions.withColumns(
        {"year": year("ref_month"), "month": month("ref_month")}
    )


def build_ledger(
    payments: DataFrame,
    withdrawals: DataFrame,
    *columns: str,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Union both feeds into a ledger with the given columns, deduplicating redelivered rows.

    ``paid_cents`` is null for withdrawals and ``withdrawn_cents`` for payments. Grouping the
    ledger replaces a join of the feeds and, unlike a join, partially aggregates hot keys before
    the shuffle. Supports batch and streaming input. ``arrange`` can repartition the entries before
    deduplication, so that the caller's aggregation reuses the same shuffle.
    """
    paid = payments.withColumnRenamed("amount_cents", "paid_cents")
    withdrawn = withdrawals.withColumnRenamed("amount_cents", "withdrawn_cents")
    entries = with_period(paid.unionByName(withdrawn, allowMissingColumns=True))
    entry_id = coalesce("withdrawal_id", "payment_id").alias("entry_id")
    return arrange(
        entries.select(entry_id, "paid_cents", "withdrawn_cents", *columns)
    ).distinct()


def sum_cents() -> list[Column]:
    """Return aggregates that sum a ledger's paid and withdrawn cents, defaulting to 0."""
    return [
        sum_or_zero(column).alias(column)
        for column in ("paid_cents", "withdrawn_cents")
    ]


def with_observed_risk(totals: DataFrame, rules: MonthlyRules) -> DataFrame:
    """Add the exact withdrawal rate, computed from totals in cents, and its risk band."""
    rate = exact_pct(col("withdrawn_cents"), col("paid_cents"))
    return totals.withColumn("withdrawal_rate_pct", rate).withColumn(
        "risk_band", risk_band(col("withdrawal_rate_pct"), rules)
    )


def observed_monthly(
    payments: DataFrame, withdrawals: DataFrame, rules: MonthlyRules = MonthlyRules()
) -> DataFrame:
    """Compute families, payments, withdrawals, gap, rate and risk band per territory and month."""
    totals = (
        build_ledger(payments, withdrawals, *OBSERVED_KEY, "family_id")
        .filter(col("territory_id").isNotNull())
        .groupBy(*OBSERVED_KEY)
        .agg(count_distinct("family_id").alias("beneficiaries"), *sum_cents())
        .withColumn("gap_cents", col("paid_cents") - col("withdrawn_cents"))
    )
    return with_observed_risk(totals, rules)


def compare_with_estimates(monthly: DataFrame, observed: DataFrame) -> DataFrame:
    """Compare estimated and observed risk bands per year, with the rate's mean absolute error."""

    def select_rate_and_band(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *OBSERVED_KEY,
            col("withdrawal_rate_pct").alias(f"{prefix}_rate"),
            col("risk_band").alias(f"{prefix}_band"),
        )

    abs_error = F.abs(col("estimated_rate") - col("observed_rate"))
    return (
        select_rate_and_band(monthly, "estimated")
        .join(select_rate_and_band(observed, "observed"), list(OBSERVED_KEY))
        .groupBy("year", "estimated_band", "observed_band")
        .agg(
            count(abs_error).alias("pairs"),
            count_distinct(when(abs_error.isNotNull(), col("territory_id"))).alias(
                "territories"
            ),
            avg(abs_error).alias("mean_abs_rate_error"),
        )
        .filter(col("pairs") > 0)
    )


def find_risk_streaks(observed: DataFrame, min_months: int = 2) -> DataFrame:
    """Find each territory's streaks of consecutive calendar months in the highest risk band."""
    territory_window = Window.partitionBy("territory_id").orderBy("year", "month")
    # Gaps and islands: month index minus row number is constant within a streak.
    streak_id = month_index(col("year"), col("month")) - row_number().over(
        territory_window
    )
    month_start = make_date("year", "month", lit(1))
    return (
        observed.filter(col("risk_band") == HIGH_RISK)
        .withColumn("run", streak_id)
        .groupBy("territory_id", "run")
        .agg(
            F.min(month_start).alias("first_month"),
            F.max(month_start).alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum("gap_cents").alias("gap_cents"),
            F.min("withdrawal_rate_pct").alias("lowest_rate_pct"),
        )
        .filter(col("months") >= min_months)
        .drop("run")
    )


def reconcile_payments(payments: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Return withdrawal totals and a reconciliation status for every payment ID in either feed."""
    paid = col("paid_cents")
    withdrawn = col("withdrawn_cents")
    status = (
        when(paid.isNull(), "no_payment")
        .when(paid <= 0, "not_payable")
        .when(col("withdrawal_count") == 0, "unclaimed")
        .when(withdrawn < paid, "partial")
        .when(withdrawn == paid, "settled")
        .otherwise("overdrawn")
    )
    withdrawals_no_territory = withdrawals.drop("territory_id")
    return (
        build_ledger(
            payments,
            withdrawals_no_territory,
            "payment_id",
            "territory_id",
            "withdrawn_at",
        )
        .filter(col("payment_id").isNotNull())
        .groupBy("payment_id")
        .agg(
            F.max("territory_id").alias("territory_id"),
            F.max(paid).alias("paid_cents"),
            count(withdrawn).alias("withdrawal_count"),
            sum_or_zero(withdrawn).alias("withdrawn_cents"),
            F.min("withdrawn_at").cast("date").alias("first_withdrawn_on"),
        )
        .withColumn("status", status)
    )


def compute_withdrawal_delays(payments: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Compute whole seconds from each payment's release to the first withdrawal at or after it.

    This is almost always the payment's earliest withdrawal, which a single aggregation finds. Only
    payments with withdrawals both before and after their release need a join, which is salted.
    """
    released_at = col("released_at")
    earliest = col("earliest")
    latest = col("latest")
    withdrawal_times = withdrawals.select("payment_id", "withdrawn_at").dropna()
    withdrawal_ranges = materialize(
        payments.select("payment_id", "territory_id", "released_at")
        .unionByName(withdrawal_times, allowMissingColumns=True)
        .groupBy("payment_id")
        .agg(
            F.max("territory_id").alias("territory_id"),
            F.max("released_at").alias("released_at"),
            F.min("withdrawn_at").alias("earliest"),
            F.max("withdrawn_at").alias("latest"),
        )
        .filter(latest >= released_at)
        .drop("latest")
    )
    salted_times = withdrawal_times.withColumn(
        "salt", salt("withdrawn_at", _WITHDRAWAL_SALT_BUCKETS)
    )
    first_after_release = (
        withdrawal_ranges.filter(earliest < released_at)
        .withColumn(
            "salt", explode(sequence(lit(0), lit(_WITHDRAWAL_SALT_BUCKETS - 1)))
        )
        .join(salted_times, ["payment_id", "salt"])
        .filter(col("withdrawn_at") >= released_at)
        .groupBy("payment_id", "territory_id", "released_at")
        .agg(F.min("withdrawn_at").alias("earliest"))
    )
    delay = whole_seconds_between(released_at, earliest).alias("delay_seconds")
    first_withdrawals = withdrawal_ranges.filter(earliest >= released_at).unionByName(
        first_after_release
    )
    return first_withdrawals.select("payment_id", "territory_id", delay)


def calibrate_seasonality(
    payments: DataFrame, withdrawals: DataFrame, rules: MonthlyRules = MonthlyRules()
) -> DataFrame:
    """Return each month's assumed and observed seasonal weights and observed withdrawal factor."""
    positive_amount = when(col("paid_cents") > 0, col("paid_cents"))
    calendar = payments.sparkSession.range(1, 13, numPartitions=1).selectExpr(
        "int(id) AS month"
    )
    payment_aggs = [
        count(positive_amount).alias("payment_count"),
        F.sum(positive_amount).alias("granted"),
    ]
    monthly_totals = (
        build_ledger(payments, withdrawals, "month")
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("month")
        .agg(*payment_aggs, *sum_cents())
    )
    global_window = Window.partitionBy()
    overall_mean = try_divide(
        F.sum("granted").over(global_window), F.sum("payment_count").over(global_window)
    )
    return monthly_totals.select(
        "month",
        seasonal_weight(rules).alias("assumed_seasonality"),
        "payment_count",
        (try_divide("granted", "payment_count") / overall_mean).alias(
            "observed_seasonality"
        ),
        try_divide("withdrawn_cents", "paid_cents").alias("observed_withdrawal_factor"),
    )


def build_yearly_indicators(
    payments: DataFrame, territories: DataFrame, programme: Programme = Programme()
) -> DataFrame:
    """Aggregate payments into the three yearly indicators, as a long indicator table."""
    yearly_measures = (
        with_period(payments)
        .filter(col("territory_id").isNotNull())
        .select("payment_id", "territory_id", "year", "family_id", "amount_cents")
        .distinct()
        .groupBy("territory_id", "year")
        .agg(
            (F.sum("amount_cents") / 100).alias("total_value"),
            count_distinct("family_id").cast("double").alias("beneficiaries"),
        )
        .withColumn("avg_value", try_divide("total_value", "beneficiaries"))
    )
    indicator_structs = [
        struct(lit(label).alias("indicator"), col(measure).alias("value"))
        for measure, label in programme.labels.items()
    ]
    return yearly_measures.join(territories, "territory_id", "left").select(
        "territory_id",
        "territory_name",
        "year",
        lit(programme.category).alias("category"),
        inline(array(*indicator_structs)),
    )
