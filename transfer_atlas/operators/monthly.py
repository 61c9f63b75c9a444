"""The monthly table: annual values allocated to months as estimates, not observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, least, lit

from transfer_atlas.functions.bands import risk_band
from transfer_atlas.functions.numeric import double_array, round_half_up
from transfer_atlas.operators.annual import ANNUAL_KEY
from transfer_atlas.settings import MonthlyRules

MONTHLY_KEY = (*ANNUAL_KEY, "month")


def seasonal_weight(rules: MonthlyRules) -> Column:
    """Return the assumed seasonal weight for the ``month`` column."""
    return element_at(double_array(rules.seasonality), col("month"))


def _withdrawal_factor(rules: MonthlyRules) -> Column:
    """Return the assumed share withdrawn, computed in basis points to avoid rounding."""
    base_bps = round(rules.base_withdrawal_factor * 10_000)
    pct_points_sql = f"month + pmod(territory_id, {rules.territory_cycle:d})"
    return expr(f"least({base_bps} + 100 * ({pct_points_sql}), 10000) / 10000")


def filter_recent_years(
    annual: DataFrame, rules: MonthlyRules = MonthlyRules()
) -> DataFrame:
    """Keep the years that get monthly estimates, from ``rules.first_year`` onwards."""
    return annual.filter(col("year") >= rules.first_year)


def filter_recent_or_last_years(
    annual: DataFrame, rules: MonthlyRules = MonthlyRules()
) -> DataFrame:
    """Keep the recent years and each territory's last year.

    Latest-year and monthly results need only these rows, so a job can persist a small table
    instead of rescanning a large one.
    """
    last_year = F.max("year").over(Window.partitionBy("territory_id"))
    with_cutoff = annual.withColumn(
        "needed_from", least(last_year, lit(rules.first_year))
    )
    return with_cutoff.filter("year >= needed_from").drop("needed_from")


def build_monthly_table(
    annual: DataFrame, rules: MonthlyRules = MonthlyRules()
) -> DataFrame:
    """Explode each recent annual row into 12 months of payment, withdrawal, rate, gap and risk band.

    Each step uses the rounded result of the previous one, as in ledger accounting. The expansion
    is a generator expression, so it needs no join or shuffle.
    """
    return (
        filter_recent_years(annual, rules)
        .withColumn("month", expr("explode(sequence(1, 12))"))
        .withColumn("seasonality", seasonal_weight(rules))
        .withColumns(
            {
                "paid_est": round_half_up("total_value / 12 * seasonality"),
                "beneficiaries_est": round_half_up(
                    "beneficiaries * seasonality", places=0
                ),
                "withdrawal_factor": _withdrawal_factor(rules),
            }
        )
        .withColumn("withdrawn_est", round_half_up("paid_est * withdrawal_factor"))
        .withColumns(
            {
                "withdrawal_rate_pct": round_half_up(
                    "try_divide(withdrawn_est, paid_est) * 100"
                ),
                "gap": round_half_up("paid_est - withdrawn_est"),
            }
        )
        .withColumn("risk_band", risk_band(col("withdrawal_rate_pct"), rules))
    )
