"""Threshold-based classification of withdrawal risk and territory size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from transfer_atlas.settings import MonthlyRules

# Risk band labels as they appear in the programme's reports.
HIGH_RISK = "alto"
MODERATE_RISK = "moderado"
LOW_RISK = "baixo"

# Minimum population (inclusive) for each size class.
SIZE_CLASSES = {"small": 1, "medium": 20_000, "large": 100_000}


def risk_band(rate_pct: Column, rules: MonthlyRules) -> Column:
    """Return the risk band for a withdrawal rate. A null rate is classified as low risk."""
    return (
        when(rate_pct < rules.high_risk_below_pct, HIGH_RISK)
        .when(rate_pct < rules.moderate_risk_below_pct, MODERATE_RISK)
        .otherwise(LOW_RISK)
    )


def size_class(population: Column) -> Column:
    """Return 'small', 'medium' or 'large', or null if the population is null or not positive."""
    largest_first = reversed(SIZE_CLASSES.items())
    return coalesce(
        *(when(population >= threshold, name) for name, threshold in largest_first)
    )
