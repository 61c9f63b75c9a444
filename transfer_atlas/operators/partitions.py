"""Partition sizing, hot key detection and salting to keep task sizes stable as a table grows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from transfer_atlas.operators.skew import BROADCAST_KEYS, salt

# Target average row count per aggregation or sort task.
TASK_ROWS = 400_000
_SALT_BUCKETS = 64
# Hash buckets per partition, and the multiple of its expected row count above which a bucket is hot.
_SLOTS_PER_PARTITION, _HOT_SHARES = 32, 4


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Count the input rows and return the number of partitions needed, at least one per core."""
    parallelism = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(sum(df.count() for df in dfs) / TASK_ROWS))


def has_hot_key(rows: DataFrame, partitions: int, keys: Sequence[str]) -> Column:
    """Scan the keys and return a condition that matches every row with a hot key.

    ``partitions`` comes from ``estimate_partition_count``. Keys are counted in a bounded number of
    hash buckets, so the counts and the condition stay small for any table. A rare key that hashes
    to the same bucket as a hot key is also treated as hot.
    """
    num_buckets = min(partitions * _SLOTS_PER_PARTITION, BROADCAST_KEYS)
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    bucket_counts = rows.groupBy(bucket.alias("slot")).count()
    hot_buckets = bucket_counts.filter(
        col("count") > _HOT_SHARES * partitions * TASK_ROWS / num_buckets
    )
    return bucket.isin([row.slot for row in hot_buckets.collect()])


def dealt(
    rows: DataFrame, partitions: int, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Repartition by ``keys`` and a new ``_salt`` column, which splits hot keys by ``spread_by``.

    Grouping by the keys and salt then needs no further shuffle. This suits high-cardinality keys,
    where map-side aggregation would hold a whole input split in memory for no benefit.
    """
    return rows.withColumn("_salt", salt(spread_by, _SALT_BUCKETS)).repartition(
        partitions, *keys, "_salt"
    )
