"""Readers for daily snapshots stored as folders of JSON files.

    <root>/<yyyy-MM-dd>/networks.json        the network directory as a single file, or
    <root>/<yyyy-MM-dd>/networks/*           the paginated network directory
    <root>/<yyyy-MM-dd>/stations_output/*    one file per network

Readers return one row per file: `snapshot_date`, `file_name` and the full `body`. Each file is
validated as a whole, which Spark's record-based JSON reader does not support.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokemart.schemas import SNAPSHOT_FILES
from spokemart.session import session_with_settings
from spokemart.sources import file_tasks
from spokemart.sources.tables import ANY_FILE_AGE
from spokemart.storage.folders import Folder
from spokemart.storage.tables import create_empty_df

DIRECTORY_FILE = "networks.json"
DIRECTORY_FOLDER = "networks"
STATIONS_FOLDER = "stations_output"

_DAY = r"\d{4}-\d\d-\d\d"
_BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class Snapshot:
    """The date and location of a daily snapshot. The folder name need not match the date."""

    day: date
    path: str


def find_snapshots(spark: SparkSession, root: str) -> list[Snapshot]:
    """Return a snapshot for each date-named folder under `root`, oldest first."""
    folder = Folder(spark, root)
    names = [name for name in folder.subfolders() if re.fullmatch(_DAY, name)]
    return [
        Snapshot(date.fromisoformat(name), f"{folder.path}/{name}") for name in names
    ]


def get_snapshot_fingerprint(spark: SparkSession, snapshot: Snapshot) -> list[tuple]:
    """Return a fingerprint that changes when snapshot files are added, removed or replaced."""
    folder = Folder(spark, snapshot.path)
    names = (DIRECTORY_FILE, DIRECTORY_FOLDER, STATIONS_FOLDER)
    return [(folder.modified_s(name), folder.size(name)) for name in names]


def read_directory_files(
    spark: SparkSession, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Read each snapshot's network directory, whether it is a single file or paginated."""
    return _read_files(spark, snapshots, [DIRECTORY_FILE, DIRECTORY_FOLDER])


def read_station_files(spark: SparkSession, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Read every file in each snapshot's station folder, non-recursively."""
    return _read_files(spark, snapshots, [STATIONS_FOLDER])


def stream_station_files(
    spark: SparkSession, root: str, files_per_batch: int
) -> DataFrame:
    """Stream the station files of all snapshots under `root` as they arrive.

    Files must be moved into place atomically. Files found by `unlisted_station_files` are excluded.
    """
    reader = (
        _small_file_session(spark).readStream.format("binaryFile").schema(_BINARY_FILES)
    )
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_FILE_AGE)
    files = _rebind_to_session(
        spark,
        _filter_readable_files(reader.load(f"{root}/????-??-??/{STATIONS_FOLDER}")),
    )
    return _decode_files(files, F.element_at(F.split("path", "/"), -3).try_cast("date"))


def unlisted_station_files(
    spark: SparkSession, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """List the station files that Spark's file sources skip: empty files, `_*`, `.*` and `*:*`.

    Rows have a `path` instead of a body, so callers can filter them before calling `read_unlisted`.
    """
    return _find_unlisted_files(
        spark, _resolve_path_dates(spark, snapshots, [STATIONS_FOLDER])
    )


def read_unlisted(files: DataFrame) -> DataFrame:
    """Read unlisted files, repartitioning by path to spread a folder's files across tasks."""
    repartitioned_df = files.repartition("path")
    content_df = repartitioned_df.mapInArrow(
        file_tasks.read_files, f"{files.schema.toDDL()}, content binary"
    )
    return _decode_files(content_df, F.col("snapshot_date"))


def restore_archive(files: DataFrame, root: str, folder: str) -> None:
    """Extract an archive table with one row per file into `<root>/<snapshot_date>/<folder>/`.

    Snapshots are archived as Parquet rows because millions of small files strain a file system;
    this restores them for a replay. Writes run on the executors, and task retries are idempotent.
    """
    target_path = Folder(files.sparkSession, root).path
    content_df = files.select(
        F.col("snapshot_date").cast("string").alias("day"),
        "file_name",
        F.col("body").cast("binary").alias("content"),
    )
    write_counts_df = content_df.mapInArrow(
        partial(file_tasks.write_files, target_path, folder), "files bigint"
    )
    write_counts_df.write.format("noop").mode("append").save()


def _read_files(
    spark: SparkSession, snapshots: Sequence[Snapshot], names: list[str]
) -> DataFrame:
    days = _resolve_path_dates(spark, snapshots, names)
    if not days:
        return create_empty_df(spark, SNAPSHOT_FILES)
    scan = _filter_readable_files(
        _small_file_session(spark).read.format("binaryFile").load(list(days))
    )
    return read_unlisted(_find_unlisted_files(spark, days)).union(
        _decode_files(scan, _snapshot_date_from_path(days))
    )


def _resolve_path_dates(
    spark: SparkSession, snapshots: Sequence[Snapshot], names: list[str]
) -> dict[str, date]:
    """Map the path of each named file or folder to its snapshot date, skipping missing paths."""
    days = {}
    for snapshot in snapshots:
        folder = Folder(spark, snapshot.path)
        days |= {
            f"{folder.path}/{name}": snapshot.day
            for name in names
            if folder.exists(name)
        }
    return days


def _find_unlisted_files(spark: SparkSession, days: dict[str, date]) -> DataFrame:
    path_indexes_df = spark.range(len(days), numPartitions=max(len(days), 1))
    unlisted_df = path_indexes_df.mapInArrow(
        partial(file_tasks.find_unlisted_files, list(days)), "path string"
    )
    return unlisted_df.select(
        _snapshot_date_from_path(days).alias("snapshot_date"), _file_name(), "path"
    )


def _snapshot_date_from_path(days: dict[str, date]) -> Column:
    date_by_path = F.create_map(
        *[F.lit(str(item)) for entry in days.items() for item in entry]
    )
    date_by_path = date_by_path.cast("map<string, string>")
    parent_path = F.regexp_replace("path", "/[^/]*$", "")
    return F.coalesce(date_by_path[parent_path], date_by_path[F.col("path")]).cast(
        "date"
    )


def _file_name() -> Column:
    return F.substring_index("path", "/", -1).alias("file_name")


def _small_file_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session tuned for scanning files of a few kilobytes.

    By default, a task reads at most 32 files and a stream launches one listing task per file.
    The scheduling overhead of those tasks exceeds the work they do.
    """
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
    return session_with_settings(spark, settings)


def _rebind_to_session(spark: SparkSession, scan: DataFrame) -> DataFrame:
    """Rebind another session's DataFrame to `spark`, so its query is registered with `spark`."""
    view_name = f"scan_{uuid.uuid4().hex}"
    scan.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _filter_readable_files(files: DataFrame) -> DataFrame:
    """Exclude file names with a colon, which Hadoop parses as a URI scheme delimiter and rejects."""
    return files.filter(~F.col("_metadata.file_path").rlike(":[^/]*$")).select(
        "path", "content"
    )


def _decode_files(files: DataFrame, day: Column) -> DataFrame:
    body = F.col("content").cast("string").alias("body")
    return files.select(day.alias("snapshot_date"), _file_name(), body)
