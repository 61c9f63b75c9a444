"""Calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor


def month_index(year: Column, month: Column) -> Column:
    """Return an index that increases by one per calendar month."""
    return year * 12 + month


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two TIMESTAMP_NTZ values, truncating any fraction."""
    return (end - start).cast("long")


def period_index(timestamp: Column, window_seconds: int) -> Column:
    """Return the index of the tumbling window that contains a TIMESTAMP_NTZ value."""
    origin = expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return floor(whole_seconds_between(origin, timestamp) / window_seconds)
