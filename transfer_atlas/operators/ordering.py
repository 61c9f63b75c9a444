"""Distributed row numbers, ranks and running sums for data too large to sort in one task.

A window over a whole table, or over one year of it, runs in a single task. These operators
range-partition the data instead, storing the partition ID in ``_slice``. Each partition is windowed
independently, then joined to a small table of offsets from the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from transfer_atlas.operators.skew import broadcast_if_small
from transfer_atlas.runtime import materialize

SortOrder = Sequence[Column | str]


def get_top_rows(df: DataFrame, limit: int, sort_order: SortOrder) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``; each task emits at most that many."""
    position = row_number().over(Window.orderBy(*sort_order))
    return df.orderBy(*sort_order).limit(limit).select(position.alias("position"), "*")


def _range_partition(df: DataFrame, sort_order: SortOrder) -> DataFrame:
    # Range boundaries are resampled in every job, so callers must materialize before reading twice.
    return df.repartitionByRange(*sort_order).withColumn("_slice", spark_partition_id())


def _sum_preceding_partitions(column: str, by: Sequence[str] = ()) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))


def with_running_sums(
    df: DataFrame, sort_order: SortOrder, sums: Mapping[str, Column]
) -> DataFrame:
    """Add running sums. Values must be non-null and ``sort_order`` must have no ties."""
    window = (
        Window.partitionBy("_slice")
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = materialize(
        _range_partition(df, sort_order).withColumns(
            {name: F.sum(v).over(window) for name, v in sums.items()}
        )
    )
    offsets = (
        local_sums.groupBy("_slice")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            "_slice",
            *(_sum_preceding_partitions(name).alias(f"_{name}") for name in sums),
        )
    )
    return local_sums.join(broadcast_if_small(offsets), "_slice").select(
        *df.columns, *((col(f"_{name}") + col(name)).alias(name) for name in sums)
    )


def with_position(df: DataFrame, sort_order: SortOrder) -> DataFrame:
    """Add a 1-based row number as ``position``. ``sort_order`` must have no ties."""
    return with_running_sums(df, sort_order, {"position": lit(1)})


def with_rank(
    df: DataFrame, value_col: str, by: Sequence[str], spread_by: str
) -> DataFrame:
    """Add each row's ``rank`` in its group, largest value first; ties share a rank.

    A skewed value is split across several partitions by ``spread_by``. Group keys and values
    must not be null.
    """
    local_window = Window.partitionBy(*by, "_slice").orderBy(desc(value_col))
    partitioned = _range_partition(df, [*by, desc(value_col), spread_by])
    local_ranks = materialize(
        partitioned.withColumn("_rank", rank().over(local_window))
    )

    # Ties that span a partition boundary keep the rank from the first partition ending in that value.
    boundary_window = Window.partitionBy(*by).orderBy("_slice")
    last_value_rank = F.min(col("_before") + col("_rank")).over(
        Window.partitionBy(*by, "_last")
    )
    boundaries = (
        local_ranks.groupBy(*by, "_slice")
        .agg(
            count("*").alias("_rows"),
            F.min(value_col).alias("_last"),
            F.max("_rank").alias("_rank"),
        )
        .withColumn("_before", _sum_preceding_partitions("_rows", by))
        .withColumn("_last_rank", last_value_rank)
        .select(
            *by,
            "_slice",
            "_before",
            lag("_last").over(boundary_window).alias("_open_value"),
            lag("_last_rank").over(boundary_window).alias("_open_rank"),
        )
    )
    global_rank = when(
        col(value_col) == col("_open_value"), col("_open_rank")
    ).otherwise(col("_before") + col("_rank"))
    ranked = local_ranks.join(broadcast_if_small(boundaries), [*by, "_slice"])
    return ranked.select(*df.columns, global_rank.alias("rank"))
