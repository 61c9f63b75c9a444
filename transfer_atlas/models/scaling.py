"""Standardisation of features to mean 0 and population variance 1."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from transfer_atlas.functions.numeric import sql_double


def _fill_null_sql(feature: str) -> str:
    return f"coalesce(double({feature}), 0)"


@dataclass(frozen=True)
class Scaler:
    """Feature means and standard deviations over ``rows`` rows, with nulls treated as 0.

    MLlib's scaler uses the sample standard deviation and returns vectors, whereas these z-scores
    use the population standard deviation and are published as columns.
    """

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    rows: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute feature means and standard deviations in one pass."""
        values = [_fill_null_sql(feature) for feature in features]
        means = ", ".join(f"coalesce(avg({value}), 0)" for value in values)
        stddevs = ", ".join(
            f"if(min({v}) < max({v}), stddev_pop({v}), 0)" for v in values
        )
        stats = df.selectExpr(
            f"array({means})", f"array({stddevs})", "count(*)"
        ).first()
        return cls(list(features), *stats)

    def _formulas(self) -> list[str]:
        return [
            (
                f"({_fill_null_sql(name)} - {sql_double(mean)}) / {sql_double(stddev)}"
                if stddev
                else "0d"
            )
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def scores(self) -> list[Column]:
        """Return a ``z_`` column per feature. Constant features get a z-score of 0."""
        named_formulas = zip(self._formulas(), self.features)
        return [
            expr(f"{formula} AS z_{feature}") for formula, feature in named_formulas
        ]

    def point(self) -> Column:
        """Return the z-scores as a single array column."""
        return expr(f"array({', '.join(self._formulas())})")

    def locate(self, values: Sequence[float]) -> list[float]:
        """Standardise a single feature vector."""
        return [
            (value - mean) / stddev if stddev else 0.0
            for value, mean, stddev in zip(values, self.means, self.deviations)
        ]


def standardise(
    df: DataFrame, key_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return each row's key columns and feature z-scores. Scans the input twice."""
    return df.select(*key_cols, *Scaler.fit(df, features).scores())
