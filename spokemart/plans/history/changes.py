"""Change detection between loads.

Records are deduplicated before windowing, so a station's window holds at most one row per load.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from spokemart.functions.columns import changed_fields
from spokemart.functions.numbers import percent
from spokemart.functions.times import instant
from spokemart.operators.joins import diff_tables
from spokemart.plans.ingest.records import (
    get_accepted_stations,
    kept_networks,
    kept_stations,
)
from spokemart.schemas import NETWORKS, STATION_KEY, STATIONS
from spokemart.storage.tables import Table

CHANGE_FEED_SCHEMA = {
    "load_date": "date",
    "network_id": "string",
    "station_id": "string",
    "action": "string",
    "changed_columns": "string",
    "old_bikes": "int",
    "new_bikes": "int",
}

_STATION_VALUE_COLUMNS = [name for name in STATIONS if name not in STATION_KEY]


def get_latest_load_date(records: DataFrame) -> date | None:
    """Collect the maximum `load_date` so that filters on it can be pushed down to the scan."""
    return records.agg(F.max("load_date")).first()[0]


def directory_diff(networks: DataFrame, records: DataFrame) -> DataFrame:
    """Return the networks that are added, missing or changed in the latest load."""
    latest_networks = kept_networks(
        records.filter(F.col("load_date") == get_latest_load_date(records))
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "missing").otherwise("changed")
    )
    changed_columns = F.when(old.isNull() | new.isNull(), "").otherwise(
        changed_fields(old, new, NETWORKS)
    )
    return diff_tables(networks.select(*NETWORKS), latest_networks, ["id"]).select(
        "id",
        change_type.alias("difference"),
        changed_columns.alias("changed_columns"),
        old["name"].alias("old_name"),
        new["name"].alias("new_name"),
    )


def overwrites(stations: DataFrame, records: DataFrame, value: Column) -> DataFrame:
    """Pair each deduplicated record's `value` (`new`) with the one it replaces (`old`), if any."""
    # Stored rows have a null load date, so they sort first.
    return (
        kept_stations(records)
        .unionByName(stations, allowMissingColumns=True)
        .select("load_date", *STATION_KEY, "record_id", value.alias("new"))
        .withColumn("old", F.lag("new").over(_load_date_window(*STATION_KEY)))
        .filter(F.isnotnull("load_date"))
    )


def station_changes(stations: DataFrame, records: DataFrame) -> DataFrame:
    """Derive inserts and updates from the loads. A station missing from a load is not deleted."""
    old, new = F.col("old"), F.col("new")
    changed_columns = F.when(old.isNull(), "").otherwise(
        changed_fields(old, new, _STATION_VALUE_COLUMNS)
    )
    row_pairs = overwrites(stations, records, F.struct(*_STATION_VALUE_COLUMNS))
    return row_pairs.filter(~old.eqNullSafe(new)).select(
        "load_date",
        *STATION_KEY,
        F.when(old.isNull(), "insert").otherwise("update").alias("action"),
        changed_columns.alias("changed_columns"),
        old["bikes"].alias("old_bikes"),
        new["bikes"].alias("new_bikes"),
    )


def change_feed_table(spark: SparkSession, path: str) -> Table:
    """Return the change feed table, partitioned by load date."""
    return Table(spark, path, CHANGE_FEED_SCHEMA, part_by="load_date")


def write_change_feed(feed: Table, stations: DataFrame, records: DataFrame) -> None:
    """Overwrite only the partitions for the dates in `records`, clearing any with no changes."""
    feed.replace(station_changes(stations, records), feed.parts_of(records))


def stale_overwrites(stations: DataFrame, records: DataFrame) -> DataFrame:
    """Return deduplicated records that are older, by parsed timestamp, than the row they replace."""
    old, new = F.col("old"), F.col("new")
    stale_records = overwrites(stations, records, instant("timestamp")).filter(
        new < old
    )
    return stale_records.select(
        "load_date",
        *STATION_KEY,
        "record_id",
        old.alias("old_time"),
        new.alias("new_time"),
    )


def network_growth(records: DataFrame) -> DataFrame:
    """Count stations per network and load, with openings and closures since its previous load."""
    # Only the stations with the latest `last_seen` date can have been in the previous load.
    most_recent = F.max(F.struct("last_seen", "count"))
    load_counts = (
        get_accepted_stations(records)
        .select(*STATION_KEY, "load_date")
        .distinct()
        .withColumn(
            "last_seen", F.lag("load_date").over(_load_date_window(*STATION_KEY))
        )
        .groupBy("network_id", "load_date", "last_seen")
        .count()
        .groupBy("network_id", "load_date")
        .agg(F.sum("count").alias("stations"), most_recent.alias("recent"))
        .withColumn(
            "previous_date", F.lag("load_date").over(_load_date_window("network_id"))
        )
        .withColumn("before", F.lag("stations").over(_load_date_window("network_id")))
    )
    current_count = F.col("stations")
    previous_count = F.col("before")
    previous_date = F.col("previous_date")
    any_retained = F.col("recent.last_seen") == previous_date
    retained_count = F.when(any_retained, F.col("recent.count")).when(
        previous_date.isNotNull(), 0
    )
    return load_counts.select(
        "network_id",
        "load_date",
        "stations",
        "previous_date",
        (current_count - retained_count).alias("opened"),
        (previous_count - retained_count).alias("closed"),
        percent(current_count - previous_count, previous_count).alias("growth_pct"),
    )


def _load_date_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("load_date")
