"""Nearest-neighbour and radius searches between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.functions.geo import POSITION, to_cartesian, has_valid_coordinates
from spokemart.functions.numbers import DEPOT_BIKES
from spokemart.operators.proximity import (
    CELL_LIMIT,
    find_nearest_candidates,
    find_within_radius,
)
from spokemart.operators.ranking import top_n_per_key
from spokemart.schemas import STATION_KEY
from spokemart.storage.scratch import materialize


def nearest_stocked(
    stations: DataFrame,
    radius_m: float = 2_000,
    count: int = 3,
    cell_limit: int = CELL_LIMIT,
) -> DataFrame:
    """Find each empty station's nearest same-network stations with bikes; `place` is 0 if none."""
    located = stations.filter(has_valid_coordinates())
    bikes = F.col("bikes")
    empty = located.filter(bikes == 0)
    stocked = located.filter(bikes.between(1, DEPOT_BIKES - 1))
    # Among stations with identical coordinates, only the lowest ids can win the tiebreak.
    eligible = top_n_per_key(stocked, [*POSITION, "network_id"], ["station_id"], count)

    point_cols = [*STATION_KEY, F.col("network_id").alias("scope"), *to_cartesian()]
    probes = empty.select(*point_cols)
    targets = materialize(eligible.select(*point_cols, bikes))
    candidates = find_nearest_candidates(
        probes, targets, radius_m, count, cell_limit=cell_limit
    )

    # Add a null placeholder per empty station. It ranks first only if there is no real candidate.
    with_placeholders = candidates.unionByName(
        empty.select(*STATION_KEY), allowMissingColumns=True
    )
    order = [F.rint(F.col("distance_m") * 1000).asc_nulls_last(), "other_station_id"]
    is_placeholder = F.isnull("distance_m")
    rank = F.col("place")
    return (
        top_n_per_key(with_placeholders, STATION_KEY, order, count)
        .filter(~is_placeholder | (rank == 1))
        .withColumn("place", F.when(is_placeholder, 0).otherwise(rank))
        .select(*STATION_KEY, "place", "other_station_id", "other_bikes", "distance_m")
    )


def overlapping_networks(
    stations: DataFrame, radius_m: float = 50, cell_limit: int = CELL_LIMIT
) -> DataFrame:
    """Find network pairs with stations within `radius_m` of each other, and count those stations.

    Station pairs are counted without enumerating them: a network's stations with identical
    coordinates form one weighted site.
    """
    sites = materialize(
        stations.filter(has_valid_coordinates())
        .groupBy(F.col("network_id").alias("owner"), *POSITION)
        .agg(F.count("*").alias("weight"))
        .select(
            F.monotonically_increasing_id().alias("id"),
            "owner",
            "weight",
            *to_cartesian(),
        )
    )
    neighbours = find_within_radius(
        sites, sites, radius_m, rivals=True, cell_limit=cell_limit
    )
    links = neighbours.links
    if neighbours.has_boxes:
        # Boxes matched in aggregate have no distance, so run a nearest-neighbour search for it.
        nearest = find_nearest_candidates(
            sites, sites, radius_m, 1, rivals=True, cell_limit=cell_limit
        )
        links = links.unionByName(
            nearest.drop("other_weight"), allowMissingColumns=True
        )

    # Each pair appears in both directions, so count it only from the lower network id.
    network = F.col("owner")
    other_network = F.col("other_owner")
    site_weight = F.col("weight")
    return (
        links.groupBy("id", network, other_network, site_weight)
        .agg(
            F.sum("other_weight").alias("partners"),
            F.min("distance_m").alias("distance_m"),
        )
        .groupBy(
            F.least(network, other_network).alias("network_a"),
            F.greatest(network, other_network).alias("network_b"),
        )
        .agg(
            F.sum(
                F.when(network < other_network, site_weight * F.col("partners"))
            ).alias("pairs"),
            F.sum(F.when(network < other_network, site_weight)).alias("stations_a"),
            F.sum(F.when(network > other_network, site_weight)).alias("stations_b"),
            F.min("distance_m").alias("min_distance_m"),
        )
    )
