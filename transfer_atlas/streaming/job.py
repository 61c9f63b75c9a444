"""Shared lifecycle for streaming jobs: starting, stopping and resuming."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from transfer_atlas.runtime import default_settings
from transfer_atlas.settings import Settings
from transfer_atlas.sources.inputs import InputTable
from transfer_atlas.sources.outputs import OutputFolder

# Rows can arrive arbitrarily late, so no job has a watermark and state is unbounded.
# RocksDB keeps state off-heap and checkpoints only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that keep output tables up to date.

    A job's checkpoint and tables share one folder; restarting in that folder resumes the job.
    """

    name: str
    # The input tables streamed into ``transform``, in argument order.
    feeds: tuple[InputTable, ...]

    def __init__(self, outputs: OutputFolder, settings: Settings = Settings()) -> None:
        self.spark = outputs.spark
        self.folder = f"{outputs.root}/{self.name}"
        self.checkpoint = f"{self.folder}/checkpoint"
        self.settings = settings

    @abstractmethod
    def transform(self, *inputs: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows form each micro-batch."""

    @abstractmethod
    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(
        self,
        data_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        inputs = [
            feed.stream(self.spark, data_dir, files_per_batch) for feed in self.feeds
        ]
        writer = (
            self.transform(*inputs)
            .writeStream.outputMode("update")
            .foreachBatch(self.save)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        with default_settings(self.spark, _STATE_DEFAULTS):
            return writer.start()

    def catch_up(self, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        query = self.start(data_dir, files_per_batch=files_per_batch)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
