"""A changelog stream of annual totals, used to maintain aggregates incrementally."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    row_number,
    split,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from transfer_atlas.operators.annual import (
    ANNUAL_KEY,
    TERRITORY_KEY,
    filter_programme_cells,
)
from transfer_atlas.operators.skew import salt
from transfer_atlas.settings import Programme

_CANDIDATE_SCHEMA = pa.schema(
    {
        "territory_id": pa.int64(),
        "territory_name": pa.string(),
        "year": pa.int32(),
        "line_no": pa.int64(),
        "total_value": pa.float64(),
    }
)
_STATE_SCHEMA = (
    "territory_id array<bigint>, territory_name array<string>, year array<int>, "
    "line_no array<bigint>, total_value array<double>"
)
_CHANGELOG_SCHEMA = (
    "territory_id bigint, territory_name string, year int, total_value double, sign int"
)
# Sentinels for other indicators, which create an annual row with no total and sort after any total.
_NO_LINE, _NO_TOTAL = 2**63 - 1, math.inf

# Each grouping key Spark passes to Python costs milliseconds, so territories are grouped in shards.
# A shard is large enough to amortize that overhead, and small enough to rewrite for one late row.
_FEED_BYTES_PER_SHARD = 256 * 2**10
# Minimum and maximum number of shards per shuffle partition.
_FEWEST_SHARDS, _MOST_SHARDS = 16, 256


def compute_shard_keys(spark: SparkSession, feed_bytes: int) -> list[int]:
    """Return shard keys for a feed's state, evenly distributed across shuffle partitions.

    A small range of consecutive keys would hash unevenly and skew the sort work across tasks.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_per_partition = math.ceil(
        feed_bytes / _FEED_BYTES_PER_SHARD / num_partitions
    )
    shards_per_partition = min(max(target_per_partition, _FEWEST_SHARDS), _MOST_SHARDS)
    row_num = row_number().over(
        Window.partitionBy(salt("id", num_partitions)).orderBy("id")
    )
    candidates = spark.range(3 * shards_per_partition * num_partitions).withColumn(
        "turn", row_num
    )
    return sorted(
        row.id
        for row in candidates.filter(col("turn") <= shards_per_partition).collect()
    )


def _select_earliest_candidates(candidates: pa.Table) -> pa.Table:
    """Return the first candidate per annual key by line number, then total, then input order."""
    ranked = candidates.sort_by(
        [("line_no", "ascending"), ("total_value", "ascending")]
    )
    indexed = ranked.append_column("place", [np.arange(len(ranked))])
    first_indices = indexed.group_by(ANNUAL_KEY, use_threads=False).aggregate(
        [("place", "min")]
    )
    return ranked.take(first_indices["place_min"])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by annual key to reduce shuffle volume."""
    for batch in batches:
        yield from _select_earliest_candidates(pa.table(batch)).to_batches()


def _to_changelog(candidates: pa.Table, sign: int) -> pd.DataFrame:
    totals = candidates.select([*ANNUAL_KEY, "total_value"])
    return totals.append_column("sign", pa.repeat(sign, len(totals))).to_pandas(
        use_threads=False
    )


def _update_shard_state(
    shard: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new candidates into a shard's state and emit changelog rows for changed totals."""
    stored = (
        pa.table(list(state.get), schema=_CANDIDATE_SCHEMA)
        if state.exists
        else _CANDIDATE_SCHEMA.empty_table()
    )
    candidates = stored.append_column("is_new", pa.repeat(False, len(stored)))
    for pdf in pdf_iter:
        incoming = pa.table(
            [pdf[name].to_numpy() for name in _CANDIDATE_SCHEMA.names],
            schema=_CANDIDATE_SCHEMA,
        )
        incoming = incoming.append_column("is_new", pa.repeat(True, len(incoming)))
        candidates = _select_earliest_candidates(
            pa.concat_tables([candidates, incoming])
        )
    if changed := candidates.filter(candidates["is_new"]):
        state.update(
            tuple(
                candidates[name].to_numpy().tolist() for name in _CANDIDATE_SCHEMA.names
            )
        )
        if stored:
            superseded = stored.join(
                changed, list(ANNUAL_KEY), join_type="left semi", use_threads=False
            )
            yield _to_changelog(superseded, -1)
        yield _to_changelog(changed, 1)


def build_totals_changelog(
    indicators: DataFrame,
    programme: Programme = Programme(),
    shard_keys: Sequence[int] = range(1024),
) -> DataFrame:
    """Build a changelog stream of annual rows with their ``total_value`` and a ``sign``.

    A new row is emitted with sign 1. When a total with a lower line number supersedes it, the old
    row is retracted with sign -1 and the replacement follows with sign 1. Each territory's totals
    are stored in state under one of the ``shard_keys``, and a batch reads only the affected
    shards. A stream must be resumed with its original shard keys.
    """
    is_total = col("indicator") == programme.total_label
    non_null_cells = filter_programme_cells(indicators, programme).dropna(
        subset="value"
    )
    candidates = non_null_cells.select(
        *ANNUAL_KEY,
        when(is_total, col("line_no")).otherwise(_NO_LINE).alias("line_no"),
        when(is_total, col("value")).otherwise(_NO_TOTAL).alias("total_value"),
    )
    key_array = split(lit(",".join(map(str, shard_keys))), ",").cast("array<bigint>")
    return (
        candidates.mapInArrow(_deduplicate_batches, candidates.schema)
        # A single null would make pandas cast the whole shard's line numbers to float.
        .withColumn("line_no", coalesce("line_no", lit(_NO_LINE)))
        .withColumn(
            "shard", key_array[pmod(F.hash(*TERRITORY_KEY), lit(len(shard_keys)))]
        )
        .groupBy("shard")
        .applyInPandasWithState(
            _update_shard_state,
            _CHANGELOG_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("total_value", nullif("total_value", lit(_NO_TOTAL)))
    )
