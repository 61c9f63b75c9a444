"""From raw documents to token ids: drop toxic, repeated and benchmark text, then encode the rest.

Run with ``spark-submit corpus_pipeline.py DATA_DIR RESULT_DIR``. The data directory contains the
``documents``, ``labels`` and ``benchmark`` tables; ``TOKENIZER_DIR`` points to the vocabularies.

Each stage takes (spark, docs, data directory). All but the last preserve the input columns,
regardless of their names. Null text is treated as empty, other nulls pass through, and empty input
produces empty output. Duplicate rows are retained until the near-duplicate stage deduplicates them.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from transfer_atlas.llm import bpe
from transfer_atlas.llm.decontamination import drop_contaminated
from transfer_atlas.llm.expressions import held_out
from transfer_atlas.llm.line_dedup import drop_frequent_lines
from transfer_atlas.llm.queries import load_default_tokenizer
from transfer_atlas.llm.simhash import drop_near_duplicates
from transfer_atlas.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from transfer_atlas.llm.toxicity import drop_toxic, train_toxicity
from transfer_atlas.sources.scratch import ScratchTables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier, excluding the 20% holdout, and drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity(docs, LABELS.read(spark, sf_dir).filter(~held_out()))
    )


def remove_frequent_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines from each text and recompute ``n_chars``. No rows are dropped."""
    return drop_frequent_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group; empty texts form one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the text)."""
    encoded = bpe.round_trip(docs, load_default_tokenizer())
    return encoded.withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "lossless": col("decoded") == coalesce("text", lit("")),
        }
    ).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_frequent_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing each stage's output to Parquet.

    Intermediate tables are written to a new location on the cluster's shared storage, so losing an
    executor costs at most one stage of recomputation. Each table is deleted once the next is
    complete, so the job stores at most two copies of the corpus.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    scratch = ScratchTables()
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.keep_only(docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the result as Parquet."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "result_dir", help="where to write the result; it must not exist yet"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus-pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
