"""Reverse geocoding of stations to the nearest city in the network directory."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.functions.geo import (
    EARTH_RADIUS_M,
    POSITION,
    to_cartesian,
    distance_m,
    has_valid_coordinates,
)
from spokemart.operators.joins import lookup_join
from spokemart.operators.proximity import find_nearest_candidates
from spokemart.operators.ranking import first_per_key
from spokemart.plans.mart.build import transform_networks
from spokemart.schemas import STATION_KEY
from spokemart.storage.scratch import materialize

# Most stations match at the first radius. Only the rest are retried, finally with a global search.
_SEARCH_RADII_M = (30_000, 600_000, math.pi * EARTH_RADIUS_M)


def geocode(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Match each station with valid coordinates to its nearest place.

    A place is a network with a city, a country and valid centre coordinates. Distances are compared
    to the millimetre, and ties go to the lowest id. `differs` flags a city or country that does not
    match the station's own network, and is null for orphan stations. If there are no places, all
    added columns are null.
    """
    network_dim = transform_networks(networks).select(
        "network_id",
        "city",
        "country",
        *(F.col(f"network_{x}").alias(x) for x in POSITION),
    )
    network_dim = materialize(network_dim)
    places = network_dim.filter(
        has_valid_coordinates() & (F.col("city") != "") & (F.col("country") != "")
    )
    places = materialize(
        first_per_key(places, POSITION, ["network_id"]).select("*", *to_cartesian())
    )

    unmatched = stations.filter(has_valid_coordinates()).select(
        *STATION_KEY, *POSITION, *to_cartesian()
    )
    matches = []
    distance = distance_m(POSITION, ("other_latitude", "other_longitude"))
    for radius_m in _SEARCH_RADII_M:
        candidates = find_nearest_candidates(unmatched, places, radius_m, 1)
        nearest = first_per_key(
            candidates, STATION_KEY, [F.rint(distance * 1000), "other_network_id"]
        )
        match_cols = (
            "other_network_id",
            "other_city",
            "other_country",
            distance.alias("distance_m"),
        )
        matches.append(materialize(nearest.select(*STATION_KEY, *match_cols)))
        unmatched = materialize(
            unmatched.join(matches[-1], list(STATION_KEY), "left_anti")
        )
        if unmatched.isEmpty():
            break

    geocoded = reduce(DataFrame.union, matches)
    geocoded = geocoded.unionByName(
        unmatched.select(*STATION_KEY), allowMissingColumns=True
    )
    network_lookup = network_dim.select(
        "network_id", "city", "country", F.lit(True).alias("listed")
    )
    is_same_place = F.equal_null("city", "other_city") & F.equal_null(
        "country", "other_country"
    )
    return lookup_join(geocoded, network_lookup, ["network_id"], "left").select(
        *STATION_KEY,
        F.col("other_network_id").alias("place_network_id"),
        F.col("other_city").alias("city"),
        F.col("other_country").alias("country"),
        "distance_m",
        F.when(F.col("listed") & F.isnotnull("distance_m"), ~is_same_place).alias(
            "differs"
        ),
    )
