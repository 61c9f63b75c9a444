"""Family-level payment analysis: turnover and duplicate payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    when,
)

from transfer_atlas.functions.dates import month_index
from transfer_atlas.operators.transactions import OBSERVED_KEY, with_period


def compute_turnover(payments: DataFrame) -> DataFrame:
    """Break down each territory's monthly count of paid families by turnover status.

    A family is ``new`` in its first month in the territory, ``returned`` after a gap, and
    otherwise ``continuing``. It is ``leaving`` if it is not paid there the next month. That is
    not yet known for the last month in the data, so ``leaving`` is null for that month.
    """
    month_idx = month_index(col("year"), col("month"))
    last_month_idx = with_period(payments).agg(F.max(month_idx)).scalar()
    # Deduplication leaves one row per family, territory and month, so window partitions stay small.
    window = Window.partitionBy("territory_id", "family_id").orderBy("year", "month")
    gap_before = month_idx - lag(month_idx).over(window)
    gap_after = lead(month_idx).over(window) - month_idx
    return (
        with_period(payments.filter(col("amount_cents") > 0))
        .select(*OBSERVED_KEY, "family_id")
        .dropna()
        .distinct()
        .withColumns({"since": gap_before, "until": gap_after})
        .groupBy(*OBSERVED_KEY)
        .agg(
            count("*").alias("families"),
            count_if(isnull("since")).alias("new"),
            count_if(col("since") > 1).alias("returned"),
            count_if(col("since") == 1).alias("continuing"),
            count_if(~col("until").eqNullSafe(1)).alias("leaving"),
        )
        .withColumn("leaving", when(month_idx < last_month_idx, col("leaving")))
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Return families with more than one instalment in a month, net of reversals.

    ``territories`` counts the paying territories; more than one suggests a duplicate registration.
    """
    amount = col("amount_cents")
    return (
        with_period(payments.filter(isnotnull("family_id")))
        .select("payment_id", "family_id", *OBSERVED_KEY, amount)
        .distinct()
        .groupBy("family_id", "year", "month")
        .agg(
            count_if(amount > 0).alias("instalments"),
            count_if(amount < 0).alias("reversals"),
            count_distinct(when(amount > 0, col("territory_id"))).alias("territories"),
            F.sum(amount).alias("net_cents"),
        )
        .filter("instalments - reversals > 1")
    )
