"""Restore archived snapshots for replay."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from spokemart.session import run_concurrently
from spokemart.sources import snapshots
from spokemart.sources.tables import read_table
from spokemart.storage.scratch import create_scratch_folder

_FOLDERS = {
    "network_files": snapshots.DIRECTORY_FOLDER,
    "station_files": snapshots.STATIONS_FOLDER,
}


def restore_snapshots(
    spark: SparkSession, data_dir: str, *table_names: str, root: str | None = None
) -> str:
    """Extract `network_files`, `station_files` or both into snapshot folders; return their root."""
    root = root or create_scratch_folder(spark, "snapshots").path
    restore_tasks = [
        partial(
            snapshots.restore_archive,
            read_table(spark, data_dir, name),
            root,
            _FOLDERS[name],
        )
        for name in table_names
    ]
    run_concurrently(spark, *restore_tasks)
    return root


def extract_archived_snapshots(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[snapshots.Snapshot]:
    """Extract the archive tables to a scratch folder and return daily snapshots, oldest first."""
    return snapshots.find_snapshots(
        spark, restore_snapshots(spark, data_dir, *table_names)
    )
