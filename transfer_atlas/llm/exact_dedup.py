"""Exact deduplication using a binomial-tree merge of sorted runs of digests.

Each input partition produces one run. Each round clears the next low-order digit of the run id,
merging ``fan_in`` sorted runs into one. Runs are partitioned across the cluster by digest, so even
the root run is not confined to one task, and a merge receives a text at most once per input run,
regardless of how many duplicates it has. Only digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    octet_length,
    regexp_replace,
    spark_partition_id,
    struct,
    xxhash64,
)

from transfer_atlas.llm.documents import keep_documents
from transfer_atlas.llm.expressions import document_key, sha256, sanitised_text
from transfer_atlas.operators.skew import join_lookup
from transfer_atlas.runtime import materialize

FAN_IN = 16
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Runs are sorted by the 64-bit digest. To guard against hash collisions, entries are merged only
# if their byte length and SHA-256 also match.
_ENTRY_COLUMNS = ("run", "digest", "n_bytes", "text_sha256")


def digest_runs(docs: DataFrame) -> DataFrame:
    """Hash each row into its partition's run. ``claim`` ranks duplicates; the smallest is kept."""
    normalised = docs.select(
        struct(
            (-length(sanitised_text())).alias("shortness"), document_key().alias("key")
        ).alias("claim"),
        regexp_replace(sanitised_text(), WHITESPACE_PATTERN, "").alias("text"),
    )
    return normalised.select(
        spark_partition_id().alias("run"),
        xxhash64("text").alias("digest"),
        octet_length("text").alias("n_bytes"),
        sha256(col("text")).alias("text_sha256"),
        "claim",
    )


def merge_runs(entries: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merge all runs, returning the smallest ``claim`` and the row ``count`` per distinct text."""
    if fan_in < 2:
        raise ValueError("a merge needs a fan_in of 2 or more")
    max_run_id = entries.agg(F.max("run")).first()[0] or 0
    merged = entries.withColumn("count", lit(1))
    stride = 1
    while stride == 1 or stride <= max_run_id:
        stride *= fan_in
        merged = (
            merged.withColumn("run", col("run") - col("run") % stride)
            .sortWithinPartitions(*_ENTRY_COLUMNS)
            .groupBy(*_ENTRY_COLUMNS)
            .agg(F.min("claim").alias("claim"), F.sum("count").alias("count"))
        )
    return merged.select("text_sha256", "claim", "count")


def exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. The row with the most code points is kept, with ties broken by
    smallest id (nulls last). Rows with the same id and text all count towards the group size and
    share the same ``kept`` value.
    """
    entries = materialize(digest_runs(docs))
    groups = materialize(merge_runs(entries, fan_in).withColumnRenamed("claim", "best"))
    joined = join_lookup(
        entries.select("text_sha256", "claim"), groups, ["text_sha256"], loads=groups
    )
    return joined.select(
        col("claim.key.doc_id").alias("doc_id"),
        col("best.key.doc_id").alias("keep_id"),
        col("count").alias("group_size"),
        (col("claim") == col("best")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Deduplicate by text, keeping exactly one row per group as chosen by ``exact_duplicates``."""
    entries = materialize(digest_runs(docs))
    selected_keys = materialize(merge_runs(entries, fan_in).select("claim.key"))
    return keep_documents(docs, entries.select("claim.key"), selected_keys)
