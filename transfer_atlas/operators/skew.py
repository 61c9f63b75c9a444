"""Joins that handle data skew, where one key holds a large share of the rows."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from transfer_atlas.runtime import materialize

BROADCAST_ROW_LIMIT = 200_000
SALT_BUCKETS = 1024
# Salted join limits: the maximum keys to broadcast and the minimum target rows per salt bucket.
BROADCAST_KEYS, SMALLEST_PART = 50_000, 1_000
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b")

# An aggregate function that can merge its own partial results (e.g. sum, min, max), and its input.
AggregateSpec = tuple[Callable[[Column | str], Column], Column]


def salt(column: str, num_buckets: int = SALT_BUCKETS) -> Column:
    """Hash ``column`` to a deterministic salt in ``[0, num_buckets)`` for splitting a hot key."""
    return pmod(F.hash(column), lit(num_buckets))


def broadcast_if_small(lookup: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is within the row limit."""
    materialized = materialize(lookup)
    return (
        broadcast(materialized)
        if materialized.count() <= (max_rows or BROADCAST_ROW_LIMIT)
        else materialized
    )


def with_group_totals(
    rows: DataFrame,
    by: Sequence[str],
    totals: Mapping[str, AggregateSpec],
    spread_by: str,
) -> DataFrame:
    """Add group totals to each row, like a window aggregate but without one task per group.

    Groups are salted by ``spread_by``. Only their partial aggregates are shuffled to one partition,
    and the totals are joined back on the salted key. ``rows`` is read twice, and group keys must
    not be null.
    """
    salted = rows.withColumn("_salt", salt(spread_by))
    group_window = Window.partitionBy(*by)
    group_totals = (
        salted.groupBy(*by, "_salt")
        .agg(
            *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in totals.items()
            }
        )
    )
    return salted.join(group_totals, [*by, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    loads: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Perform an inner or left shuffle join, salting hot keys to spread their rows across tasks.

    A hot key holds more than ``1 / BROADCAST_KEYS`` of the rows, so there are fewer than
    ``BROADCAST_KEYS`` of them and they can be broadcast. ``loads`` supplies the row ``count`` per
    key if already known; otherwise ``rows`` is scanned an extra time. ``hashed`` requests a shuffle
    hash join: each task holds its lookup partition in memory, so ``rows`` is not sorted or spilled.
    """
    loads = materialize(rows.groupBy(*keys).count()) if loads is None else loads
    total_rows = loads.agg(F.sum("count")).first()[0] or 0
    bucket_size = max(SMALLEST_PART, total_rows / BROADCAST_KEYS)
    hot_keys = broadcast(
        loads.filter(col("count") > bucket_size).select(
            *keys, ceil(col("count") / bucket_size).cast("int").alias("_parts")
        )
    )
    row_hash = F.hash(
        *(
            name
            for name, dtype in rows.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        )
    )
    # Rows with a null join key never match, so they can go to any partition.
    salt_bucket = (
        when(reduce(or_, map(isnull, keys)), row_hash)
        .when(isnotnull("_parts"), pmod(row_hash, "_parts"))
        .otherwise(0)
    )
    salted_rows = rows.join(hot_keys, list(keys), "left").withColumn(
        "_part", salt_bucket
    )
    replicated_lookup = lookup.join(hot_keys, list(keys), "left").withColumn(
        "_part", explode(sequence(lit(0), coalesce("_parts", lit(1)) - 1))
    )
    if hashed:
        replicated_lookup = replicated_lookup.hint("shuffle_hash")
    return (
        salted_rows.drop("_parts")
        .join(replicated_lookup.drop("_parts"), [*keys, "_part"], how)
        .drop("_part")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    loads: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast it if small, else use ``salted_join``."""
    if lookup.count() <= BROADCAST_KEYS:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, loads, hashed)
