"""Maintain a current-state station table from snapshot files as they arrive."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokemart.functions.columns import prevent_inlining
from spokemart.functions.times import instant
from spokemart.operators.ranking import first_per_key
from spokemart.plans.ingest.files import (
    DAMAGED_STATUSES,
    FILE_KEY,
    FILE_ORDER,
    explode_stations,
)
from spokemart.schemas import STATION_KEY
from spokemart.session import run_concurrently
from spokemart.sources import snapshots
from spokemart.storage.commits import CommitLog
from spokemart.storage.folders import Folder
from spokemart.storage.keyed import KeyedTable
from spokemart.streaming.jobs import StreamJob, each_once

_CURRENT_STATION_SCHEMA = {
    "network_id": "string",
    "station_id": "string",
    "snapshot_date": "date",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
    "timestamp": "timestamp",
    "bikes": "int",
    "free": "int",
}
_STORED_STATION_SCHEMA = {
    **_CURRENT_STATION_SCHEMA,
    "file_name": "string",
    "pos": "int",
}
_FILE_SCHEMA = {"snapshot_date": "date", "file_name": "string"}

# Trust a folder's modification time only once it is this old, as two changes can share a timestamp.
_SETTLE_TIME_S = 5


class CurrentStations(StreamJob):
    """Maintain the latest snapshot record per station. Corrupt files are listed in `quarantine`.

    Rows store their source file and position, so deduplication gives the same result for
    late-arriving files. Each batch reads only the buckets for its networks and writes only the
    changed stations.

    Spark's file source skips empty files and certain file names. Every trigger checks the modified
    folders for these unlisted files, and each is read once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        snapshots_dir: str,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._snapshots_dir = snapshots_dir
        self._stations = KeyedTable.bucketed(
            spark,
            f"{path}/stations",
            _STORED_STATION_SCHEMA,
            "network_id",
            buckets,
            keys=STATION_KEY,
        )
        self._tables.append(self._stations)
        self.quarantine = self._table(
            "quarantine", _FILE_SCHEMA | {"fate": "string"}, FILE_KEY, FILE_KEY[0]
        )
        self._applied = self._table(
            "applied_unlisted", _FILE_SCHEMA, FILE_KEY, FILE_KEY[0]
        )
        self._folder_times = CommitLog(spark, f"{path}/folder_times")

    def watch(self, files_per_batch: int = 100_000) -> DataFrame:
        """Return the stream of station files that this job consumes."""
        return snapshots.stream_station_files(
            self.spark, self._snapshots_dir, files_per_batch
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # The rate source forces a micro-batch on every trigger, even when Spark lists no new files.
        ticks_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return stream_df.unionByName(
            ticks_df.select(F.col("value").alias("tick")), True
        )

    def apply(self, batch_df: DataFrame) -> None:
        super().apply(
            explode_stations(batch_df).select(*_STORED_STATION_SCHEMA, "fate")
        )

    def result(self) -> DataFrame:
        return self._stations.read().select(*_CURRENT_STATION_SCHEMA)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._apply_unlisted_files()
        super()._on_batch(batch_df.filter(F.isnull("tick")).drop("tick"), batch_id)

    def _merge(self, batch_df: DataFrame) -> None:
        corrupt_df = batch_df.filter(F.col("fate").isin(*DAMAGED_STATUSES))
        accepted_df = batch_df.filter(F.col("fate") == "accepted")
        parsed_df = accepted_df.withColumn(
            "timestamp", prevent_inlining(instant("timestamp"))
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.merge(corrupt_df, each_once),
            lambda: self._stations.merge(parsed_df, _get_latest_per_station),
        )

    def _apply_unlisted_files(self) -> None:
        commit_number, previous_mtimes = self._folder_times.latest()
        stable_mtimes, changed_snapshots = {}, []
        for snapshot in snapshots.find_snapshots(self.spark, self._snapshots_dir):
            mtime = Folder(self.spark, snapshot.path).modified_s(
                snapshots.STATIONS_FOLDER
            )
            if mtime is None or mtime != previous_mtimes.get(str(snapshot.day)):
                changed_snapshots.append(snapshot)
            if mtime is not None and mtime < time.time() - _SETTLE_TIME_S:
                stable_mtimes[str(snapshot.day)] = mtime
        if changed_snapshots:
            unlisted_df = snapshots.unlisted_station_files(
                self.spark, changed_snapshots
            )
            processed_df = self._applied.read(
                {str(snapshot.day) for snapshot in changed_snapshots}
            )
            with self._landed(
                unlisted_df.join(processed_df, list(FILE_KEY), "left_anti")
            ) as new_files_df:
                if not new_files_df.isEmpty():
                    self.apply(snapshots.read_unlisted(new_files_df))
                    self._applied.upsert(new_files_df)
        if stable_mtimes != previous_mtimes:
            self._folder_times.append(stable_mtimes, after=commit_number)


def _get_latest_per_station(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, STATION_KEY, [F.desc("snapshot_date"), *FILE_ORDER])
