"""Entry points for the geographic queries.

The queries use stations whose coordinates are in range and not (0, 0). They use great-circle
distances, so neighbours across the date line or a pole are handled correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokemart.plans.geo import (
    clusters,
    coverage,
    maps,
    neighbours,
    places,
    reach,
    rebalancing,
)
from spokemart.sources.tables import read_table, read_tables


def map_grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station counts, bikes and the top network per grid cell at three zoom levels."""
    return maps.build_grid_pyramid(_read_mappable_stations(spark, data_dir))


def map_station_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic weighted sample of up to 100 stations per country for a point map."""
    return maps.sample_by_country(_read_mappable_stations(spark, data_dir))


def nearest_stocked_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each empty station's three nearest same-network stations with bikes, within 2 km."""
    return neighbours.nearest_stocked(read_table(spark, data_dir, "stations"))


def overlapping_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find network pairs with stations within 50 m, indicating competitors or a duplicate feed."""
    return neighbours.overlapping_networks(read_table(spark, data_dir, "stations"))


def station_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations across networks by density (DBSCAN) and flag isolated stations.

    A station with at least three others within 400 m is a core point. Other stations within that
    radius of a core point are border points, and the rest are noise.
    """
    return clusters.density_clusters(read_table(spark, data_dir, "stations"))


def service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign compact zones for maps and crews: one per 25 stations, at most eight per network."""
    return clusters.assign_service_zones(read_table(spark, data_dir, "stations"))


def ride_reach_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fewest rides of up to 1 km to each station from its network's largest station.

    `hops` is null for unreachable stations, which identifies disconnected parts of a network.
    """
    return reach.hops_from_hub(read_table(spark, data_dir, "stations"))


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan van transfers of bikes between stations to balance their occupancy.

    Bikes move from stations that are over half full to same-network stations within 1 km that are
    under half full, until no such pair remains.
    """
    return rebalancing.plan_moves(read_table(spark, data_dir, "stations"))


def geocode_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each station to the directory's nearest city and country, at any distance."""
    return places.geocode(*read_tables(spark, data_dir, "networks", "stations"))


def walkable_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the square km within 500 m of each network's stations, counting overlaps once."""
    return coverage.compute_walkable_area(read_table(spark, data_dir, "stations"))


def _read_mappable_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return maps.get_mappable_stations(
        *read_tables(spark, data_dir, "networks", "stations")
    )
