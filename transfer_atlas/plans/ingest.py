"""Ingest a CSV delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from transfer_atlas.runtime import default_settings
from transfer_atlas.settings import Programme
from transfer_atlas.sources import files
from transfer_atlas.sources.delivery import validate_lines, read_lines
from transfer_atlas.sources.outputs import (
    INGESTED,
    LOADED_ROWS,
    QUARANTINE,
    OutputFolder,
)


def ingest(
    lines: DataFrame, outputs: OutputFolder, programme: Programme = Programme()
) -> DataFrame:
    """Save the programme's valid rows, quarantine invalid lines and return the saved rows.

    A single write, partitioned by outcome, populates both tables. Each line is therefore parsed
    once, nothing is cached or shuffled, and the quarantine is always consistent with the loaded
    rows. Malformed lines never fail the job.
    """
    validated = validate_lines(lines, programme).filter(
        col("outcome").isin("loaded", "rejected")
    )
    files.get_overwrite_writer(validated).partitionBy("outcome").parquet(
        f"{outputs.root}/{INGESTED}"
    )
    for table in (LOADED_ROWS, QUARANTINE):
        if not outputs.exists(table):
            outputs.empty(table)
    return outputs.read(LOADED_ROWS)


def ingest_files(
    input_path: str, outputs: OutputFolder, programme: Programme = Programme()
) -> DataFrame:
    """Run ``ingest`` on a CSV file or folder, parsing each file with its own header."""
    spark = outputs.spark
    # Both passes must use the same file splits, even if the cluster is resized in between.
    partition_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, partition_conf):
        return ingest(read_lines(spark, input_path, programme), outputs, programme)
