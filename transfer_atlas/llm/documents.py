"""Join and filter documents by key, preserving all columns without name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, count_if, lit, struct

from transfer_atlas.llm.expressions import document_key
from transfer_atlas.runtime import materialize

# Maximum number of dropped-row keys to broadcast, at about 100 bytes each.
BROADCAST_VERDICTS = 500_000


def keyed(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid collisions."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def _filter_duplicate_keys(
    rows: DataFrame, keys: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Keep one row per selected key using broadcast joins, shuffling only rows with duplicates."""
    flagged_keys = keys.select("key", lit(False).alias("stays")).union(
        selected_keys.select("key", lit(True))
    )
    affected_keys = materialize(
        flagged_keys.groupBy("key")
        .agg(bool_or("stays").alias("stays"), count_if(~col("stays")).alias("copies"))
        .filter(~col("stays") | (col("copies") > 1))
    )
    unique_rows = rows.join(broadcast(affected_keys), "key", "left_anti")
    duplicate_keys = affected_keys.filter("stays")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = rows.join(broadcast(duplicate_keys), "key", "left_semi")
    return unique_rows.union(duplicate_rows.dropDuplicates(["key"]))


def keep_documents(
    docs: DataFrame, keys: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return the documents whose ``key`` is in ``selected_keys``, deduplicated by key.

    Both key tables must be materialized: ``keys`` has the ``key`` of every row, and
    ``selected_keys`` a distinct subset of them. If few rows are dropped, their keys are broadcast.
    Otherwise the documents are shuffled once to join with the selected keys.
    """
    rows = keyed(docs)
    if keys.count() - selected_keys.count() <= BROADCAST_VERDICTS:
        return _filter_duplicate_keys(rows, keys, selected_keys).select("row.*")
    return (
        rows.dropDuplicates(["key"])
        .join(selected_keys, "key", "left_semi")
        .select("row.*")
    )
