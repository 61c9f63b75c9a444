"""Named queries that run each text operator with its defaults on a full table in a data directory.

Long outputs such as texts and token lists are reported as SHA-256 digests, which makes two runs
cheap to compare. Call the operators directly for the full outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    transform,
)

from transfer_atlas.llm import bpe
from transfer_atlas.llm.decontamination import find_contamination
from transfer_atlas.llm.exact_dedup import exact_duplicates
from transfer_atlas.llm.expressions import held_out, sha256
from transfer_atlas.llm.identifiers import IDENTIFIER_KINDS
from transfer_atlas.llm.language import identify_languages, train_languages
from transfer_atlas.llm.line_dedup import dedup_lines
from transfer_atlas.llm.passages import repeated_passages
from transfer_atlas.llm.pii import sanitise
from transfer_atlas.llm.simhash import find_near_duplicates
from transfer_atlas.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from transfer_atlas.llm.toxicity import score_toxicity, train_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return bpe.load_tokenizer(os.path.join(directory, TOKENIZER_FILE))


def _hash_array(col_name: str) -> Column:
    return sha256(array_join(col(col_name).cast("array<string>"), ","))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and toxic sentences. Training excludes the 20% holdout."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = train_toxicity(docs, LABELS.read(spark, data_dir).filter(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "toxic_sentences"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        DOCUMENTS.read(spark, data_dir), load_default_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _hash_array("ids").alias("ids_sha256"),
        sha256(col("decoded")).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the size of its exact-duplicate group."""
    return exact_duplicates(DOCUMENTS.read(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, matched items and contamination flag."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _hash_array("item_ids").alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir))


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines removed per document, with a digest of the remaining text."""
    return dedup_lines(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha256(col("text")).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and spans to mask as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    kind_names = [kind.name for kind in IDENTIFIER_KINDS]
    return sanitise(DOCUMENTS.read(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in kind_names
        ),
        sha256(format_spans(filter_spans(*kind_names))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes the 20% holdout."""
    docs = DOCUMENTS.read(spark, data_dir)
    predictions = identify_languages(docs, train_languages(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 words or more repeated, exactly or nearly, from earlier documents."""
    return repeated_passages(DOCUMENTS.read(spark, data_dir))
