"""Detect near-duplicate documents by clustering SimHash fingerprints on Hamming distance.

Fingerprints are deduplicated before the search, so a heavily duplicated text costs no more than
any other. The search itself is implemented in ``pigeonring``.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lower, lpad

from transfer_atlas.llm.batches import map_text_chunks
from transfer_atlas.llm.components import connected_components
from transfer_atlas.llm.documents import keep_documents
from transfer_atlas.llm.expressions import document_key
from transfer_atlas.llm.pigeonring import spanning_links
from transfer_atlas.operators.skew import join_lookup
from transfer_atlas.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, counting duplicates. A text shorter than a shingle is treated
    as one shingle, and a text with no words has fingerprint 0.
    """
    return map_text_chunks(partial(_compute_fingerprints, shingle_words), "long")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the minimum ``key``, row ``count`` and component ``label`` per ``fingerprint``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("key"), count("*").alias("count")
        )
    )
    labels = connected_components(spanning_links(distinct, max_distance))
    joined = distinct.join(labels.toDF("fingerprint", "label"), "fingerprint", "left")
    return joined.withColumn("label", coalesce("label", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Texts with no words are linked
    like any others. Duplicate rows are preserved. Rows with a null id are included; their
    ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = materialize(_fingerprint_documents(docs, shingle_words))
    clusters = materialize(_cluster_fingerprints(fingerprints, max_distance))
    component_ids = materialize(
        clusters.groupBy("label").agg(F.min("key.doc_id").alias("component_id"))
    )
    component_lookup = materialize(
        join_lookup(clusters.select("fingerprint", "label"), component_ids, ["label"])
    )
    return join_lookup(
        fingerprints, component_lookup, ["fingerprint"], loads=clusters
    ).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the smallest id."""
    fingerprints = materialize(_fingerprint_documents(docs, shingle_words))
    representatives = (
        _cluster_fingerprints(fingerprints, max_distance)
        .groupBy("label")
        .agg(F.min("key").alias("key"))
    )
    return keep_documents(
        docs, fingerprints, materialize(representatives.select("key"))
    )
