"""The one-row summary of a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    struct,
)

from transfer_atlas.functions.numeric import two_decimal_mean
from transfer_atlas.operators.annual import TERRITORY_KEY


def mean_withdrawal_rate() -> Column:
    """Return an aggregate for the unweighted mean monthly withdrawal rate, to two decimals."""
    return F.round(two_decimal_mean("withdrawal_rate_pct"), 2)


def summarise(annual: DataFrame, monthly: DataFrame) -> DataFrame:
    """Summarise coverage, the latest year's top territory, and the monthly row count and mean rate.

    Always returns one row, even if the inputs are empty.
    """
    coverage = annual.agg(
        struct(
            count_distinct("year").alias("years_covered"),
            count_distinct("territory_id").alias("territories_covered"),
        )
    )
    top_territory = (
        annual.orderBy(desc("year"), desc_nulls_last("total_value"), *TERRITORY_KEY)
        .limit(1)
        .select(
            struct(
                col("year").alias("latest_year"),
                col("territory_name").alias("top_territory"),
                col("total_value").alias("top_value"),
            )
        )
    )
    monthly_stats = monthly.agg(
        count("*").alias("monthly_rows"),
        mean_withdrawal_rate().alias("mean_withdrawal_rate_pct"),
    )
    summary = monthly_stats.withColumns(
        {"coverage": coverage.scalar(), "leader": top_territory.scalar()}
    )
    return summary.select("coverage.*", "leader.*", *monthly_stats.columns)
