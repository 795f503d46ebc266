"""Entry points that replay the daily run over the archived snapshots, on top of the base tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spokemart.plans.ingest.archive import restore_snapshots
from spokemart.plans.refresh.daily import DailyRun, RunSettings, read_run_log, refresh
from spokemart.session import run_concurrently
from spokemart.sources.snapshots import find_snapshots
from spokemart.sources.tables import read_table
from spokemart.storage.scratch import resolve_output_folder

# Archived files are already complete, so no retry delay is needed.
_REPLAY_SETTINGS = RunSettings(retry_delay=timedelta(0))
