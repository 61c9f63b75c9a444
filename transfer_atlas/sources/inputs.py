"""Input tables, read with explicit schemas and standardised column names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from transfer_atlas.functions.numeric import finite_or_null
from transfer_atlas.settings import PUBLISHED_FIELDS
from transfer_atlas.sources.files import escape_glob

_COLUMN_NAMES = {**PUBLISHED_FIELDS, "co_uf": "state_id", "no_uf": "state_name"}
_BATCH_BYTES_PER_CORE = 256 * 2**20
_INDICATOR_VALUE_SCHEMA = (
    "co_mun bigint, no_mun string, ano int, "
    "social_categoria string, social_subcategoria string, valor double"
)


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory named ``<name>.parquet`` in a data directory."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return _standardise(
            spark.read.schema(self.schema).parquet(self.location(data_dir))
        )

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream.

        A backlog is processed in micro-batches, sized by default to the cluster's parallelism.
        """
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            num_cores = spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE
            )
        # The streaming source only accepts a single file via a glob, which also matches a directory.
        path_glob = f"{escape_glob(str(data_dir))}/{{{self.name}.parquet}}"
        return _standardise(reader.parquet(path_glob))


def _standardise(df: DataFrame) -> DataFrame:
    """Rename source columns to internal names and replace a non-finite ``value`` with null."""
    renamed_df = df.withColumnsRenamed(_COLUMN_NAMES)
    if "value" not in renamed_df.columns:
        return renamed_df
    return renamed_df.withColumn("value", finite_or_null(col("value")))


INDICATORS = InputTable("indicator_rows", f"line_no bigint, {_INDICATOR_VALUE_SCHEMA}")
DELIVERY_LINES = InputTable(
    "indicator_csv", "line_no bigint, file_name string, raw_line string"
)
REVISIONS = InputTable(
    "indicator_revisions",
    f"revision_id bigint, {_INDICATOR_VALUE_SCHEMA}, published_at timestamp_ntz",
)
PAYMENTS = InputTable(
    "payments",
    "payment_id bigint, family_id bigint, co_mun bigint, ref_month date, "
    "released_at timestamp_ntz, amount_cents bigint",
)
WITHDRAWALS = InputTable(
    "withdrawals",
    "withdrawal_id bigint, payment_id bigint, co_mun bigint, ref_month date, "
    "withdrawn_at timestamp_ntz, amount_cents bigint",
)
TERRITORIES = InputTable(
    "territories", "co_mun bigint, no_mun string, co_uf bigint, population bigint"
)
STATES = InputTable("states", "co_uf bigint, no_uf string, region_name string")
