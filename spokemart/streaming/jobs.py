"""Base class and shared helpers for the streaming jobs.

Polls can arrive days late and some clocks are off by years, but no poll may be dropped. That rules
out watermarks, and without them Spark's state store would retain every reading indefinitely. These
jobs therefore store their messages in tables partitioned by day. A batch reads only the partitions
it has rows for, recomputes only the affected stations, networks or hours, and writes only the rows
that changed.

Every merge is idempotent and independent of row order. Combined with checkpointing and Spark's
replay of interrupted batches, this ensures that no row is lost or counted twice.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokemart.functions.times import DAY_S
from spokemart.schemas import Schema
from spokemart.storage.folders import Folder
from spokemart.storage.keyed import KeyedTable
from spokemart.storage.scratch import materialize, create_scratch_folder

# Days this far apart share a partition, which bounds the partition count regardless of clock skew.
_DAY_PARTITIONS = 1_024
# A reader must finish within this many batches, after which the files it reads may be deleted.
_RETAINED_VERSIONS = 10


def day_partition_expr(timestamp_col: str) -> str:
    """Return a SQL expression that maps a timestamp to the partition for its UTC day."""
    return f"pmod(floor(unix_seconds({timestamp_col}) / {DAY_S}), {_DAY_PARTITIONS})"


def expand_day_partitions(partitions: Collection[str], *offsets: int) -> set[str]:
    """Return the given day partitions plus the partitions at each offset, in days, from them."""
    return {
        str((int(day) + offset) % _DAY_PARTITIONS)
        for day in partitions
        for offset in (0, *offsets)
    }


def each_once(rows: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Used as a merge function."""
    return rows.distinct()


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches into tables under one directory.

    A new job created on the same directory resumes from the stored state.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._path = path
        self._tables: list[KeyedTable] = []

    def apply(self, batch_df: DataFrame) -> None:
        """Merge one batch of the prepared stream into the tables. The batch is read only once."""
        with self._landed(batch_df) as staged_df:
            self._merge(staged_df)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the batches applied so far."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""
        return stream_df

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes".

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self._path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def compact(self) -> None:
        """Compact the small per-batch folders into their day partitions. Call this between runs.

        This only speeds up reads. A partition with many such folders is compacted automatically.
        """
        for table in self._tables:
            table.compact()

    def unused_folders(self, keep: int = 1) -> list[str]:
        """List the folders of superseded versions, for a retention job to delete between runs."""
        return [
            folder for table in self._tables for folder in table.unused_folders(keep)
        ]

    @abstractmethod
    def _merge(self, batch_df: DataFrame) -> None:
        """Merge a staged batch into the tables."""

    def _table(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        partition_expr: str | None = None,
    ) -> KeyedTable:
        table = KeyedTable(
            self.spark, f"{self._path}/{name}", schema, partition_expr, keys=keys
        )
        self._tables.append(table)
        return table

    @contextmanager
    def _landed(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Materialize an expensive DataFrame as a staging table that is deleted on exit."""
        folder = create_scratch_folder(self.spark, "batch")
        try:
            yield self._land(rows, folder)
        finally:
            folder.remove()

    def _land(self, rows: DataFrame, folder: Folder) -> DataFrame:
        """Write a staging table. Subclasses may override the layout to suit their reads."""
        return materialize(rows, folder)

    def _on_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.apply(batch_df)
        for table in self._tables:
            if table.version() > _RETAINED_VERSIONS:
                table.prune(_RETAINED_VERSIONS)
