"""Intermediate tables that a job writes and deletes once they are no longer needed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_atlas.runtime import new_shared_path
from transfer_atlas.sources.files import resolve_path


class ScratchTables:
    """Temporary Parquet tables for one job run, each in its own directory on shared storage.

    Storing a table truncates its lineage, so neither downstream reads nor executor loss trigger
    recomputation from upstream tables. Only directories created by ``store`` are ever deleted.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to a new directory and read it back."""
        spark = df.sparkSession
        table_dir = new_shared_path(spark)
        df.write.mode("errorifexists").parquet(table_dir)
        stored_df = spark.read.schema(df.schema).parquet(table_dir)
        self._folders[stored_df] = table_dir
        return stored_df

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all stored tables except the given ones, which must be results of ``store``."""
        if not self._folders.keys() >= set(retained_dfs):
            raise ValueError(
                "name the stored table itself, not a frame derived from it"
            )
        for stored_df in self._folders.keys() - set(retained_dfs):
            fs, path = resolve_path(
                stored_df.sparkSession, self._folders.pop(stored_df)
            )
            fs.delete(path, True)
