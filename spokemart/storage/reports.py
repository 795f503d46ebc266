"""Reports of skipped input, stored as tables because they can be as large as the input itself."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokemart.storage.folders import Folder

log = logging.getLogger(__name__)


def write_report(df: DataFrame, output_dir: str, name: str) -> int:
    """Write `df` to a new `reports/<name>-<id>` folder, log the path, and return the row count."""
    path = Folder(df.sparkSession, f"{output_dir}/reports").new_subfolder(name).path
    observation = Observation()
    # Rebalance to avoid writing many small files when each task has only a few rows.
    df.hint("rebalance").observe(observation, F.count("*").alias("rows")).write.parquet(
        path
    )
    count = observation.get["rows"]
    log.log(
        logging.WARNING if count else logging.INFO,
        "%s: %d, listed in %s",
        name,
        count,
        path,
    )
    return count
