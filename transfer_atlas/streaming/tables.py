"""Parquet tables with exactly-once micro-batch writes.

The batch ID determines the output folder. A batch replayed after a restart overwrites its own
folder and depends only on earlier batches, and readers see only committed folders. Tables whose
old batches are superseded rotate through a fixed set of folders, so history does not accumulate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from transfer_atlas.runtime import create_local_table
from transfer_atlas.sources import files

# The snapshot being written, the previous one it depends on, and one more for in-flight reads.
_RETAINED_SNAPSHOTS = 3


@dataclass(frozen=True)
class _Table:
    spark: SparkSession
    location: str
    schema: str


@dataclass(frozen=True)
class _BatchRingBuffer(_Table):
    """Stores the output of every ``stride``-th batch, retaining the latest ``size`` outputs."""

    size: int
    stride: int = 1

    def _folder(self, batch_id: int) -> str:
        return f"{self.location}/slot-{batch_id // self.stride % self.size}"

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the oldest slot, then commit it by writing the batch ID to a marker file."""
        with_batch_id = rows.withColumn("batch", lit(batch_id).cast("long"))
        files.get_overwrite_writer(with_batch_id).parquet(self._folder(batch_id))
        files.write_text(self.spark, f"{self._folder(batch_id)}/_batch", str(batch_id))

    def finished(self, before: float) -> list[int]:
        """Return the committed batch IDs lower than ``before``, in ascending order."""
        slots = files.list_child_names(self.spark, self.location)
        markers = (
            files.read_text(self.spark, f"{self.location}/{slot}/_batch")
            for slot in slots
        )
        return sorted(
            int(marker) for marker in markers if marker and int(marker) < before
        )

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including the ``batch`` column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return create_local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._folder, batch_ids))


@dataclass(frozen=True)
class AppendTable(_Table):
    """An append-only table with one folder per batch."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows."""
        files.get_overwrite_writer(rows).parquet(
            f"{self.location}/rows/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read all committed batches. Batches run serially, so only the last can be incomplete."""
        names = files.list_child_names(self.spark, f"{self.location}/rows")
        batch_ids = sorted(
            int(name.partition("=")[2]) for name in names if name.startswith("batch=")
        )
        folders = [f"{self.location}/rows/batch={batch_id}" for batch_id in batch_ids]
        if folders and not files.is_committed(self.spark, folders[-1]):
            folders.pop()
        if not folders:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


@dataclass(frozen=True)
class SnapshotTable(_Table):
    """A small table that is fully rewritten by every batch."""

    @property
    def _snapshots(self) -> _BatchRingBuffer:
        return _BatchRingBuffer(
            self.spark, f"{self.location}/snapshots", self.schema, _RETAINED_SNAPSHOTS
        )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the table's contents as of the given batch."""
        self._snapshots.write(batch_id, rows)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the latest snapshot, or the one preceding the in-progress batch ``before``."""
        return self._snapshots.read(self._snapshots.finished(before)[-1:]).drop("batch")


@dataclass(frozen=True)
class UpsertTable(_Table):
    """A large keyed, merge-on-read table where each batch writes only the changed rows.

    A row that fails the ``keep`` condition deletes its key. A full snapshot is also written every
    ``snapshot_every`` batches, so a read never merges more than that many folders.
    """

    key: Sequence[str]
    keep: Column | str = "true"
    snapshot_every: int = 32

    @property
    def _snapshots(self) -> _BatchRingBuffer:
        location = f"{self.location}/snapshots"
        return _BatchRingBuffer(
            self.spark, location, self.schema, _RETAINED_SNAPSHOTS, self.snapshot_every
        )

    @property
    def _changes(self) -> _BatchRingBuffer:
        return _BatchRingBuffer(
            self.spark, f"{self.location}/changes", self.schema, 2 * self.snapshot_every
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert, update or delete rows; keys must be unique within a batch."""
        if batch_id == 0:
            self._snapshots.write(batch_id, rows.filter(self.keep))
            return
        self._changes.write(batch_id, rows)
        if batch_id % self.snapshot_every == 0:
            self._snapshots.write(
                batch_id, self._merged(batch_id, changes_before=batch_id + 1)
            )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its version prior to the recent batch ``before``."""
        return self._merged(before, changes_before=before)

    def _merged(self, snapshot_before: float, changes_before: float) -> DataFrame:
        """Merge newer changes into the latest snapshot; small change sets avoid shuffling it."""
        snapshot_ids = self._snapshots.finished(snapshot_before)[-1:]
        last_snapshot_id = max(snapshot_ids, default=-1)
        change_ids = [
            batch_id
            for batch_id in self._changes.finished(changes_before)
            if batch_id > last_snapshot_id
        ]
        changes = self._changes.read(change_ids)
        row_num = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("batch"))
        )
        latest_df = (
            changes.withColumn("age", row_num)
            .filter("age = 1")
            .drop("age")
            .filter(self.keep)
        )
        unchanged_df = self._snapshots.read(snapshot_ids).join(
            changes, list(self.key), "left_anti"
        )
        return latest_df.unionByName(unchanged_df).drop("batch")
