"""Entry points for the change and history queries. Tables are written under `output_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokemart.operators.joins import lookup_join
from spokemart.plans.history import changes, identity, retirement, versions
from spokemart.plans.ingest.records import apply_station_loads
from spokemart.schemas import DATED_STATIONS, STATION_KEY
from spokemart.sources.tables import read_table, read_tables
from spokemart.storage.scratch import resolve_output_folder
from spokemart.storage.tables import Table


def directory_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return networks added, missing or changed in the latest directory versus the stored one.

    Upserts never delete, so this is the only place where a removed network is reported.
    """
    return changes.directory_diff(
        *read_tables(spark, data_dir, "networks", "network_records")
    )


def station_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the full daily station loads as a feed of inserts and updates for downstream tables.

    The feed has one row per load for each station that is new or differs from the row it replaces.
    """
    feed = changes.change_feed_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/station_changes"
    )
    changes.write_change_feed(
        feed, *read_tables(spark, data_dir, "stations", "station_records")
    )
    return feed.read()


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that overwrite a station with older data, which upserts do not prevent."""
    return changes.stale_overwrites(
        *read_tables(spark, data_dir, "stations", "station_records")
    )


def network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's station count per load, with openings and closures."""
    return changes.network_growth(read_table(spark, data_dir, "station_records"))


def station_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store an SCD Type 2 history of the station name, position and capacity that upserts overwrite.

    The history is backfilled from the earlier loads in one pass, then the latest load is merged in.
    """
    records = read_table(spark, data_dir, "station_records")
    backfill_records = records.filter(
        records["load_date"] < changes.get_latest_load_date(records)
    )
    history = versions.history_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/station_versions"
    )
    versions.merge_loads(history, backfill_records)
    versions.merge_loads(history, records)
    return history.read()


def retire_vanished_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending loads, move inactive stations to an archive table, and return that archive.

    A station is inactive if it is missing from all of its network's latest three loads.
    """
    output_root = resolve_output_folder(spark, output_dir)
    stored, records = read_tables(spark, data_dir, "stations", "station_records")
    stations = Table(spark, f"{output_root}/active_stations", DATED_STATIONS)
    archive = Table(spark, f"{output_root}/retired_stations", DATED_STATIONS)
    # Exclude rows archived by an earlier run, unless they have reappeared in a later load.
    merged = apply_station_loads(stored, records)
    stations.replace(
        lookup_join(merged, archive.read(), [*STATION_KEY, "last_load"], "left_anti")
    )
    retirement.retire_stations(stations, archive, records)
    return archive.read().select(*STATION_KEY, "name", "bikes", "last_load")


def station_identity_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a stable identity for renamed or relocated stations that have no source id.

    Either change gives the station a new hashed key. `origin_id` is the earliest key in the chain.
    """
    return identity.build_identity_chains(
        read_table(spark, data_dir, "station_records")
    )
