"""Read-only reports on invalid and missing values in stored stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.functions.columns import (
    prevent_inlining,
    alias_columns,
    matching_condition_names,
    sum_columns,
)
from spokemart.functions.geo import POSITION, Point, distance_m, has_valid_coordinates
from spokemart.functions.json_text import parse_json
from spokemart.functions.numbers import DEPOT_BIKES, percent, total_docks
from spokemart.operators.joins import lookup_join
from spokemart.plans.mart import build
from spokemart.schemas import STATION_KEY, to_struct_type

# A station further than this from its network's centre is probably misplaced.
NEAR_CENTRE_M = 100_000

# Mart fields that operators may omit. The `payment` array is handled separately.
_OPTIONAL_FIELDS = (
    "free_bikes",
    "empty_slots",
    "timestamp",
    "renting",
    "last_updated",
    "slots",
    "ebikes",
    "has_ebikes",
)

# Keys of `extra` that can parse to null, due to unparseable text or a JSON type mismatch.
_TEXT_PARSED_FIELDS = ("renting", "returning", "last_updated")
_PARSE_LOSS_FIELDS = (
    *_TEXT_PARSED_FIELDS,
    "slots",
    "ebikes",
    "has_ebikes",
    "payment",
    "payment-terminal",
)


def count_parse_losses(stations: DataFrame) -> DataFrame:
    """Count values that are present in `extra` but become null in the mart, per network and key."""
    raw_extra = parse_json(
        "extra", to_struct_type(dict.fromkeys(_PARSE_LOSS_FIELDS, "string"))
    )
    field_stats = []
    for key in _PARSE_LOSS_FIELDS:
        present_count = F.count(F.col("sent")[key])
        typed = F.col("typed")[key]
        parsed_count = F.count(
            build.EXTRA_CLEANERS[key](typed) if key in _TEXT_PARSED_FIELDS else typed
        )
        counts = {
            "field": F.lit(key),
            "present": present_count,
            "lost": present_count - parsed_count,
        }
        field_stats.append(F.struct(*alias_columns(counts)))
    return (
        stations.withColumns(
            {"sent": raw_extra, "typed": build.parse_extra(*_PARSE_LOSS_FIELDS)}
        )
        .groupBy("network_id")
        .agg(F.array(*field_stats).alias("fields"))
        .select("network_id", F.inline("fields"))
        .filter(F.col("lost") > 0)
    )


def compute_field_coverage(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the stations and networks reporting each mart field per country, including zeros."""
    field_counts = {field: F.count(field) for field in _OPTIONAL_FIELDS}
    field_counts["payment"] = F.count_if(F.size("payment") > 0)
    by_network = build.transform_stations(stations).groupBy("network_id")
    network_counts = by_network.agg(
        F.count("*").alias("stations"), *alias_columns(field_counts)
    )
    return (
        lookup_join(
            network_counts, build.get_network_countries(networks), ["network_id"]
        )
        .unpivot(["country", "stations"], list(field_counts), "field", "reported")
        .groupBy("country", "field")
        .agg(
            *sum_columns("stations", "reported"),
            F.count_if(F.col("reported") > 0).alias("networks_reporting"),
        )
        .withColumn("pct", percent("reported", "stations"))
    )


def counter_anomalies(stations: DataFrame) -> DataFrame:
    """Return one row per station and violated counter rule. Rules with a null operand pass."""
    bikes, free, slots, ebikes = map(F.col, ("bikes", "free", "slots", "ebikes"))
    violations = {
        "depot": bikes >= DEPOT_BIKES,
        "negative_bikes": bikes < 0,
        "negative_docks": free < 0,
        "over_capacity": total_docks(bikes, free) > slots,
        "ebikes_over_bikes": ebikes > bikes,
    }
    return build.flatten_extra(stations, "slots", "ebikes").select(
        *STATION_KEY,
        F.explode(matching_condition_names(violations)).alias("rule"),
        bikes,
        free,
        slots,
        ebikes,
    )


def misplaced_stations(
    networks: DataFrame, stations: DataFrame, max_distance_m: float = NEAR_CENTRE_M
) -> DataFrame:
    """Find stations whose position is `missing`, `zero`, `swapped`, `out_of_range` or `far`."""
    latitude, longitude = map(F.col, POSITION)
    centre = ("network_latitude", "network_longitude")
    has_centre = has_valid_coordinates(centre)

    def is_near_centre(point: Point) -> Column:
        return (
            has_centre
            & has_valid_coordinates(point)
            & (distance_m(centre, point) <= max_distance_m)
        )

    problem = (
        F.when(latitude.isNull() | longitude.isNull(), "missing")
        .when((latitude == 0) & (longitude == 0), "zero")
        .when(is_near_centre((latitude, longitude)), None)
        .when(is_near_centre((longitude, latitude)), "swapped")
        .when(~has_valid_coordinates(), "out_of_range")
        .when(has_centre, "far")
    )
    distance_to_centre = F.when(F.col("problem") == "far", distance_m(centre, POSITION))
    return (
        build.join_stations_to_networks(networks, stations)
        .withColumn("problem", prevent_inlining(problem))
        .filter(F.isnotnull("problem"))
        .select(
            *STATION_KEY, "problem", *POSITION, distance_to_centre.alias("distance_m")
        )
    )
