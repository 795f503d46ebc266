"""Cast, assign keys to, deduplicate and merge raw records.

Two opposite precedence rules apply: within a load the first record read wins, and across loads the
latest load wins, regardless of the records' own timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.functions.keys import station_key
from spokemart.functions.numbers import counter, finite_number
from spokemart.functions.times import (
    DUPLICATE_UTC_SUFFIX,
    instant,
    classify_timestamp_format,
)
from spokemart.operators.ranking import first_per_key
from spokemart.schemas import NETWORKS, STATION_KEY, STATIONS, Schema

# Feeds use one of two names for each counter. The alias is used only if the primary field is null.
COUNTER_ALIASES = {"bikes": "free_bikes", "free": "empty_slots"}

STATION_LOAD_KEY = (*STATION_KEY, "load_date")


def conform_stations(records: DataFrame) -> DataFrame:
    """Cast the coordinates and counters of raw records, and add `station_id` and `accepted`.

    A record is rejected if a counter is present but cannot be parsed. An unparseable coordinate
    becomes null without rejecting the record.
    """
    typed = (
        _parse_counters(records)
        .drop(*COUNTER_ALIASES, *COUNTER_ALIASES.values())
        .withColumnsRenamed({f"typed_{name}": name for name in COUNTER_ALIASES})
        .withColumns({name: finite_number(name) for name in ("latitude", "longitude")})
    )
    key = station_key("network_id", "id", "name", "latitude", "longitude")
    return typed.withColumn("station_id", key)


def get_accepted_stations(records: DataFrame) -> DataFrame:
    """Return the conformed station records that pass validation."""
    return conform_stations(records).filter("accepted").drop("accepted")


def get_rejected_stations(records: DataFrame) -> DataFrame:
    """Return the records with an unparseable counter, in their raw form."""
    return _parse_counters(records).filter(~F.col("accepted")).select(*records.columns)


def deduplicate_within_load(accepted: DataFrame) -> DataFrame:
    """Keep the first accepted record per station and load."""
    return first_per_key(accepted, STATION_LOAD_KEY, ["record_id"])


def kept_stations(records: DataFrame) -> DataFrame:
    """Conform, validate and deduplicate raw records to one per station and load."""
    return deduplicate_within_load(get_accepted_stations(records))


def get_accepted_networks(records: DataFrame) -> DataFrame:
    """Return the directory records with a non-null id. An empty string is a valid id."""
    return records.filter(F.isnotnull("id"))


def kept_networks(records: DataFrame) -> DataFrame:
    """Return the first accepted record per network and load."""
    return first_per_key(
        get_accepted_networks(records), ["id", "load_date"], ["record_id"]
    )


def deduplicate_with_counts(
    records: DataFrame,
    keys: Sequence[str],
    shown: Sequence[str],
    compared: Sequence[str],
) -> DataFrame:
    """Return the first record per key, with a `copies` count and a `conflicting` flag.

    Duplicates conflict if they differ in the `compared` columns. This is detected with min and max,
    which, unlike a distinct count, partially aggregate to one row per key before the shuffle.
    """
    values = F.struct(*compared)
    grouped = records.groupBy(*keys).agg(
        F.min_by(F.struct("record_id", *shown), "record_id").alias("kept"),
        F.count("*").alias("copies"),
        (F.min(values) != F.max(values)).alias("conflicting"),
    )
    return grouped.select(*keys, "kept.*", "copies", "conflicting")


def get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first record of each key's latest load, or else its stored row (null `load_date`).

    Deduplication and merging share a single shuffle, regardless of the number of loads.
    """
    return first_per_key(df, keys, [F.desc_nulls_last("load_date"), "record_id"])


def apply_network_loads(networks: DataFrame, records: DataFrame) -> DataFrame:
    """Merge a backlog of loads into `networks`, tracking each row's latest load in `last_load`."""
    return _apply_loads(networks, get_accepted_networks(records), ["id"], NETWORKS)


def apply_station_loads(stations: DataFrame, records: DataFrame) -> DataFrame:
    """Merge a backlog of loads into `stations`, tracking each row's latest load in `last_load`."""
    return _apply_loads(stations, get_accepted_stations(records), STATION_KEY, STATIONS)


def parse_timestamps(records: DataFrame) -> DataFrame:
    """Return each record's parsed timestamp, source format, and whether its time zone was repaired."""
    return records.withColumn("instant", instant("timestamp")).select(
        "record_id",
        "instant",
        classify_timestamp_format("timestamp", "instant").alias("form"),
        F.trim("timestamp")
        .endswith(DUPLICATE_UTC_SUFFIX)
        .eqNullSafe(True)
        .alias("repaired"),
    )


def _parse_counters(records: DataFrame) -> DataFrame:
    """Add `typed_bikes`, `typed_free` and `accepted`, which is true if all non-null counters parse."""
    raw_counters = {
        f"typed_{name}": F.coalesce(name, alias)
        for name, alias in COUNTER_ALIASES.items()
    }
    bikes_valid, free_valid = (
        F.isnull(name) == raw.isNull() for name, raw in raw_counters.items()
    )
    typed = records.withColumns(raw_counters).withColumns(
        {name: counter(name) for name in raw_counters}
    )
    return typed.withColumn("accepted", bikes_valid & free_valid)


def _apply_loads(
    existing: DataFrame, accepted: DataFrame, keys: Sequence[str], schema: Schema
) -> DataFrame:
    merged = get_latest_rows(
        accepted.unionByName(existing, allowMissingColumns=True), keys
    )
    previous_load = "last_load" if "last_load" in existing.columns else F.lit(None)
    return merged.select(
        *schema, F.coalesce("load_date", previous_load).alias("last_load")
    )
