"""Scratch files kept in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from spokemart.storage.folders import Folder, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured, except in local mode."""
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if sc.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new, empty folder that is deleted when the application exits."""
    return _get_application_folder(spark, get_shared_folder(spark)).new_subfolder(
        prefix
    )


def resolve_output_folder(spark: SparkSession, path: str | None) -> str:
    """Return `path` if given, or a scratch folder for callers that only need the result."""
    return path or create_scratch_folder(spark, "output").path


def materialize(
    df: DataFrame,
    folder: Folder | None = None,
    codec: str | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Write `df` to a new Parquet table, in a scratch folder by default, and read it back.

    This truncates the lineage, makes generated IDs stable, and gives the optimiser accurate size
    statistics. The output is partitioned by `split_by`, if given, to enable partition pruning.
    """
    spark = df.sparkSession
    path = (folder or create_scratch_folder(spark, "rows")).path
    df.write.parquet(path, partitionBy=split_by, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=8)
def _get_application_folder(spark: SparkSession, shared: str) -> OwnedFolder:
    folder = Folder(spark, shared).new_subfolder("spokemart")
    folder.remove_at_exit()
    return folder
