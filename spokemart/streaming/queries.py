"""Entry points that run a streaming job over all available data and return its output table.

When called again with the same `output_dir`, a job resumes and reads only new data. Late rows are
never dropped, and results do not depend on arrival order, batch boundaries or restarts. To run a
job continuously, instantiate it directly and call `start`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokemart.plans.ingest.archive import restore_snapshots
from spokemart.sources.tables import read_table, stream_table
from spokemart.storage.scratch import resolve_output_folder
from spokemart.streaming.crosscheck import SnapshotCrosscheck, union_crosscheck_streams
from spokemart.streaming.files import CurrentStations
from spokemart.streaming.polls import (
    CleanReadings,
    CountryAvailability,
    FeedHealth,
    LatestStatus,
)
from spokemart.streaming.runs import EmptySpells, ReportingSessions


def stream_station_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current stations by streaming archived station files from a watched folder.

    A late file from an older snapshot never overwrites a newer one. Corrupt files are quarantined.
    """
    output_root = resolve_output_folder(spark, output_dir)
    source_dir = restore_snapshots(
        spark, data_dir, "station_files", root=f"{output_root}/snapshots"
    )
    job = CurrentStations(spark, f"{output_root}/current_stations", source_dir)
    return job.catch_up(job.watch())


def stream_dedup_polls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the live feed by station and report time, keeping the poll with the lowest id.

    Polls without a report time are quarantined.
    """
    job = CleanReadings(
        spark, f"{resolve_output_folder(spark, output_dir)}/clean_readings"
    )
    return job.catch_up(_stream_polls(spark, data_dir))


def stream_latest_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each station's latest status by report time and when its last message arrived."""
    job = LatestStatus(
        spark, f"{resolve_output_folder(spark, output_dir)}/latest_status"
    )
    return job.catch_up(_stream_polls(spark, data_dir))


def stream_country_availability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return live hourly totals per country for the bikes-and-docks card, excluding depots.

    Each station counts once per hour, using its last reading. Late rows update the hour they report.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/country_availability"
    job = CountryAvailability(spark, path, read_table(spark, data_dir, "networks"))
    return job.catch_up(_stream_polls(spark, data_dir))


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing values and late arrivals per network over sliding three-hour windows."""
    job = FeedHealth(spark, f"{resolve_output_folder(spark, output_dir)}/feed_health")
    return job.catch_up(_stream_polls(spark, data_dir))


def stream_empty_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the intervals when each station had no bikes. Open intervals have a null end time."""
    job = EmptySpells(spark, f"{resolve_output_folder(spark, output_dir)}/empty_spells")
    return job.catch_up(_stream_polls(spark, data_dir))


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each station's reports. A gap of over three hours (an outage) ends a session."""
    job = ReportingSessions(
        spark, f"{resolve_output_folder(spark, output_dir)}/reporting_sessions"
    )
    return job.catch_up(_stream_polls(spark, data_dir))


def stream_snapshot_crosscheck(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join daily records to the same station's live messages reported within 30 minutes."""
    job = SnapshotCrosscheck(
        spark, f"{resolve_output_folder(spark, output_dir)}/snapshot_crosscheck"
    )
    records_df = stream_table(spark, data_dir, "station_records")
    return job.catch_up(
        union_crosscheck_streams(records_df, _stream_polls(spark, data_dir))
    )


def _stream_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "station_polls")
