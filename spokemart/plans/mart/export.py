"""Export the mart for external engines that read Parquet directly from a path."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.schemas import MART
from spokemart.session import temporary_settings
from spokemart.storage.folders import Folder

# Marks a folder as an export, so that a folder of unrelated files is never replaced.
_MARKER_FILE = "_MART_EXPORT"

# Unlike Spark's default, this type tells any reader that timestamps are UTC instants.
_PORTABLE_PARQUET_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def export(mart: DataFrame, path: str) -> None:
    """Write the mart to `path` as plain Parquet files, replacing the previous export.

    Files are written to a staging folder and swapped in with two renames, so readers never list a
    mix of two exports, though the folder may briefly be missing. Nothing is deleted: the previous
    export moves to `<path>.superseded/` for a retention job to remove. An empty mart produces one
    file with no rows. Raises FileExistsError if the folder holds files but is not an export.
    """
    parent_path, _, name = Folder(mart.sparkSession, path).path.rpartition("/")
    parent = Folder(mart.sparkSession, f"{parent_path}/")
    if not parent.exists(f"{name}/{_MARKER_FILE}") and parent.size(name)[0]:
        raise FileExistsError(f"{path} holds files that are no export of the mart.")
    staging = parent.new_subfolder(f"{name}.draft")
    with temporary_settings(mart.sparkSession, _PORTABLE_PARQUET_CONF):
        mart.select(
            [F.col(column).cast(dtype) for column, dtype in MART.items()]
        ).write.parquet(staging.path)
    staging.write_if_absent(_MARKER_FILE, "")
    if parent.exists(name):
        parent.rename(name, f"{name}.superseded/{uuid.uuid4().hex}")
    parent.rename(staging.name, name)
