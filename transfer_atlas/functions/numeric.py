"""Rounding, money and ratio expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    rint,
    shiftrightunsigned,
    signum,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

# Relative tolerance, larger than any difference between a double and its decimal representation.
_ROUNDING_EPSILON = 1e-14


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles in a single JVM call, regardless of its length."""
    return expr(f"array({', '.join(map(sql_double, values))})")


def log_bin(column: str, bins_per_unit: float) -> Column:
    """Bin a column on a signed logarithmic scale. The mapping is monotonically non-decreasing."""
    scale = sql_double(bins_per_unit)
    return expr(f"floor(signum({column}) * log1p(abs(double({column}))) * {scale})")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def round_half_up(expression: str, places: int = 2) -> Column:
    """Round a SQL expression by its decimal representation, ties away from zero (2.675 gives 2.68).

    The result always equals Spark's ``round``, which converts every double to a string first. That
    is only needed near a tie. Values that round the same way when perturbed up or down by epsilon
    use an arithmetic fast path, which builds the monthly table almost three times as fast.
    """
    value, scale = f"({expression})", 10.0**places
    down, up = (
        f"rint({value} * {scale * (1 + eps)!r}d)"
        for eps in (-_ROUNDING_EPSILON, _ROUNDING_EPSILON)
    )
    # Comparing by subtraction detects when both sides overflow; adding zero normalises -0.0 to 0.0.
    return expr(
        f"if({up} - {down} = 0, {down} / {scale!r}d + 0d, round({value}, {places}))"
    )


def to_hundredths(column: str) -> Column:
    """Convert a two-decimal value to a whole number of hundredths, stored as a double.

    Sums of integer-valued doubles are exact and order-independent within the range where a double
    has cent precision. Unlike integers or decimals, they do not overflow on extreme outliers.
    """
    return rint(col(column) * 100.0)


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def money_sum(column: str) -> Column:
    """Sum the two-decimal amounts in a group exactly to the cent, returning 0 if all are null."""
    return sum_or_zero(to_hundredths(column)) / 100.0


def two_decimal_mean(column: str) -> Column:
    """Return the unrounded mean of the two-decimal values in a group, independent of row order."""
    return try_divide(F.sum(to_hundredths(column)), count(column) * 100.0)


def exact_pct(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` for integers, rounded to two decimals without float error.

    Ties round away from zero. Returns null if ``total`` is 0.
    """
    abs_part = F.abs(part.cast("decimal(20,0)"))
    abs_total = F.abs(total.cast("decimal(20,0)"))
    dividend = abs_part * 20_000 + abs_total
    divisor = abs_total * 2
    basis_points = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return basis_points.cast("double") * signum(part) * signum(total) / 100.0 + 0.0


def uniform_hash(*columns: Column | str, seed: int) -> Column:
    """Hash the columns to a deterministic uniform value in (0, 1], independent of partitioning."""
    bits = shiftrightunsigned(xxhash64(*columns, lit(seed)), 11)
    return (bits + 1) / float(2**53)
