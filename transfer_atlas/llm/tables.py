"""Definitions of the text corpus tables stored in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class CorpusTable:
    """A Parquet file or directory named ``<name>.parquet``, and its required columns."""

    name: str
    columns: tuple[str, ...]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table and check for required columns. Extra columns are preserved."""
        df = spark.read.parquet(f"{data_dir}/{self.name}.parquet")
        if missing := [column for column in self.columns if column not in df.columns]:
            raise ValueError(f"the table {self.name} lacks {', '.join(missing)}")
        return df


DOCUMENTS = CorpusTable("documents", ("doc_id", "text"))
LABELS = CorpusTable("labels", ("doc_id", "toxic"))
BENCHMARK = CorpusTable("benchmark", ("item_id", "text"))
CONVERSATIONS = CorpusTable("conversations", ("conv_id", "turn", "role", "text"))
