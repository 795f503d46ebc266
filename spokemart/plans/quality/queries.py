"""Entry points for the quality gate and the data-quality reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from spokemart.plans.ingest.archive import extract_archived_snapshots
from spokemart.plans.mart.build import write_mart
from spokemart.plans.quality import backlog, feeds, gate, profiles, values
from spokemart.sources.snapshots import read_directory_files, read_station_files
from spokemart.sources.tables import read_table, read_tables
from spokemart.storage.reports import write_report
from spokemart.storage.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)

_BASE_AND_BACKLOG_TABLES = (
    "networks",
    "stations",
    "network_records",
    "station_records",
)


def source_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate's expected counts for the next mart, with orphans counted separately.

    This scans the base tables once, so the metrics can be monitored without building a mart.
    """
    return gate.compute_source_metrics(
        *read_tables(spark, data_dir, "networks", "stations")
    )


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's row counts from raw records to mart rows.

    Loads are counted independently: raw - rejected - duplicates - orphans + markers = mart rows.
    """
    return backlog.row_funnel(
        *read_tables(spark, data_dir, "network_records", "station_records")
    )


def orphan_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks with stored stations but no directory entry, and count what the mart excludes.

    `first_listed` is the date of the first backlog load containing the entry, or null if none does.
    """
    return backlog.orphan_networks(
        *read_tables(spark, data_dir, "networks", "stations", "network_records")
    )


def gate_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate's counts after each backlog load, and whether it would have passed.

    Once its network is listed, an unparseable value fails the gate daily until it is overwritten.
    """
    return backlog.gate_by_load(
        *read_tables(spark, data_dir, *_BASE_AND_BACKLOG_TABLES)
    )


def gate_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations and raw values that block publication once the backlog is applied.

    Returns one row per unparseable `renting` or `timestamp` value, with its load date.
    """
    return backlog.find_gate_violations(
        *read_tables(spark, data_dir, *_BASE_AND_BACKLOG_TABLES)
    )


def profile_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the frequency and value types of each top-level field in the archived files.

    Uses raw records, before any renaming or deduplication. Also writes a report of damaged files.
    """
    snapshots = extract_archived_snapshots(
        spark, data_dir, "network_files", "station_files"
    )
    profile = profiles.profile_files(
        read_directory_files(spark, snapshots), read_station_files(spark, snapshots)
    )
    write_report(
        profile.damaged_files, resolve_output_folder(spark, output_dir), "damaged_files"
    )
    return profile.fields


def profile_extra_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nested structure of the stations' free-form JSON to help choose new mart columns.

    Returns one row per path (such as `$.vehicles[].kind`) and type, with usage counts.
    """
    return profiles.profile_paths(read_table(spark, data_dir, "stations"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON fields added, removed or changed in type between a network's consecutive loads."""
    return profiles.detect_schema_drift(read_table(spark, data_dir, "station_records"))


def extra_parse_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON values that silently become null when parsed, per network and field.

    The quality gate checks only `renting`; this covers seven more fields.
    """
    return values.count_parse_losses(read_table(spark, data_dir, "stations"))


def field_coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mart field coverage per country, so missing data is not mistaken for zero."""
    return values.compute_field_coverage(
        *read_tables(spark, data_dir, "networks", "stations")
    )


def counter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find depots and physically impossible counts, with one row per station and violated rule."""
    return values.counter_anomalies(read_table(spark, data_dir, "stations"))


def misplaced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with invalid or implausible coordinates.

    Flags those missing, zero, swapped, out of range, or more than 100 km from the network's centre.
    """
    return values.misplaced_stations(
        *read_tables(spark, data_dir, "networks", "stations")
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and maximum record age and the stale record count per network and load."""
    return feeds.feed_freshness(read_table(spark, data_dir, "station_records"))


def frozen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads in which a network's data is identical to its previous load.

    A frozen feed passes every quality gate check while its dashboard metrics go stale.
    """
    return feeds.frozen_feeds(read_table(spark, data_dir, "station_records"))


def network_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of more than three hours with no live data from any station in a network.

    Unlike a single-station gap, these indicate a failure at the operator or in our own ingestion.
    """
    return feeds.network_outages(read_table(spark, data_dir, "station_polls"))


def live_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored and unknown stations that appear in each network's live feed.

    This shows how representative the usage metrics are of the whole network.
    """
    return feeds.compute_live_coverage(
        *read_tables(spark, data_dir, "stations", "station_polls")
    )
