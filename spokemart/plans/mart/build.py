"""Build the mart from the base tables.

The mart has one row per station of a listed network and one *marker* row, with null `station_id`,
per network without stations. *Orphans*, stations of unlisted networks, are excluded. Values are cast
and trimmed but never corrected: null means "not reported", and negative or outlier counters are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.functions.json_text import member_text, parse_json
from spokemart.functions.text import flag, trimmed_list
from spokemart.functions.times import instant
from spokemart.operators.joins import left_join_children, lookup_join
from spokemart.operators.ranges import join_children_in_ranges
from spokemart.schemas import EXTRA, LOCATION, MART, STATION_KEY, to_struct_type
from spokemart.storage.tables import Table

# Cleaning functions for the keys of `extra` that need further conversion after JSON parsing.
EXTRA_CLEANERS = {
    "renting": flag,
    "returning": flag,
    "last_updated": instant,
    "payment": trimmed_list,
    "address": F.trim,
    "post_code": F.trim,
}

_STATION_COLUMN_RENAMES = {
    "name": "station_name",
    "latitude": "station_latitude",
    "longitude": "station_longitude",
    "bikes": "free_bikes",
    "free": "empty_slots",
}


def parse_extra(*keys: str) -> Column:
    """Parse the given keys of `extra` into a struct. A type mismatch nulls only that field."""
    return parse_json("extra", to_struct_type({key: EXTRA[key] for key in keys}))


def flatten_extra(df: DataFrame, *keys: str) -> DataFrame:
    """Replace `extra` with one mart column per given key, defaulting to all ten.

    Selecting only a few keys halves the parsing time.
    """
    keys = keys or tuple(EXTRA)
    columns = {
        key.replace("-", "_"): EXTRA_CLEANERS.get(key, F.col)(f"extra.`{key}`")
        for key in keys
    }
    return df.withColumn("extra", parse_extra(*keys)).withColumns(columns).drop("extra")


def transform_networks(networks: DataFrame) -> DataFrame:
    """Return the mart's network columns, parsed once per network rather than once per station."""
    parsed_columns = {
        "location": parse_json("location", to_struct_type(LOCATION)),
        "company": parse_json("company", "array<string>"),
    }
    return networks.withColumns(parsed_columns).select(
        F.col("id").alias("network_id"),
        F.trim("name").alias("network_name"),
        F.col("location.latitude").alias("network_latitude"),
        F.col("location.longitude").alias("network_longitude"),
        F.trim("location.city").alias("city"),
        F.trim("location.country").alias("country"),
        trimmed_list("company").alias("company"),
        F.trim("system").alias("system"),
    )


def network_country() -> Column:
    """Extract the mart's `country` from a network's `location` JSON."""
    return F.trim(member_text("location", "country"))


def get_network_countries(networks: DataFrame) -> DataFrame:
    """Return each `network_id` with its `country`."""
    return networks.select(
        F.col("id").alias("network_id"), network_country().alias("country")
    )


def rename_station_columns(stations: DataFrame) -> DataFrame:
    """Trim `name` and apply the mart's column names, leaving `timestamp` and `extra` unparsed."""
    return stations.withColumn("name", F.trim("name")).withColumnsRenamed(
        _STATION_COLUMN_RENAMES
    )


def transform_stations(stations: DataFrame) -> DataFrame:
    """Return the mart's station columns for all stations, including orphans."""
    return flatten_extra(
        rename_station_columns(stations).withColumn("timestamp", instant("timestamp"))
    )


def join_stations_to_networks(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the mart's network columns to otherwise unchanged `stations` rows, dropping orphans."""
    return lookup_join(stations, transform_networks(networks), ["network_id"])


def station_label() -> Column:
    """Build a `network/station` label from the names, omitting a null name and its separator."""
    return F.concat_ws("/", "network_name", "station_name")


def mart_rows(
    networks: DataFrame,
    stations: DataFrame,
    in_ranges: bool = False,
    input_rows: int | None = None,
) -> DataFrame:
    """Build the 27-column mart. Parsing runs before the join, while partitions are still balanced.

    With `in_ranges`, the join output is range-partitioned by station key. Both tables are counted
    to size the ranges, unless `input_rows` provides an estimated row count.
    """
    join_inputs = transform_networks(networks), transform_stations(stations)
    if in_ranges:
        joined = join_children_in_ranges(*join_inputs, *STATION_KEY, input_rows)
    else:
        joined = left_join_children(*join_inputs, ["network_id"])
    derived_columns = {
        "payment": F.coalesce("payment", F.array()),
        "network_station": station_label(),
        "companies_count": F.size("company"),
    }
    return joined.withColumns(derived_columns).select(*MART)


def write_mart(
    networks: DataFrame,
    stations: DataFrame,
    table: Table,
    in_ranges: bool = False,
    input_rows: int | None = None,
) -> DataFrame:
    """Write the mart as Parquet, replacing the previous build, and read it back.

    Set `in_ranges` if the mart will be staged, to avoid a shuffle during staging.
    """
    mart = mart_rows(networks, stations, in_ranges, input_rows)
    return table.read(
        version=table.update(lambda _: mart, note={"in_ranges": in_ranges})
    )
