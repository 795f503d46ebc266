"""Spatial clustering of stations: DBSCAN across networks and k-means zones within each network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.functions.geo import AXES, POSITION, to_cartesian, has_valid_coordinates
from spokemart.operators.graphs import label_components
from spokemart.operators.joins import lookup_join
from spokemart.operators.kmeans import TASK_POINTS, kmeans_per_group
from spokemart.operators.proximity import CELL_LIMIT, Neighbours, find_within_radius
from spokemart.schemas import STATION_KEY
from spokemart.storage.scratch import materialize


def density_clusters(
    stations: DataFrame,
    radius_m: float = 400,
    neighbours: int = 3,
    cell_limit: int = CELL_LIMIT,
) -> DataFrame:
    """Run DBSCAN on stations with valid coordinates, labelling each `core`, `border` or `noise`.

    A core station has at least `neighbours` others within the radius. A cluster's label is its
    lowest core station key, and a border station joins the adjacent cluster with the lowest label.
    Stations with identical coordinates get the same result, so they form one weighted site.
    """
    located = stations.filter(has_valid_coordinates()).select(*STATION_KEY, *POSITION)
    sites = materialize(
        located.groupBy(*POSITION)
        .agg(
            F.count("*").alias("weight"), F.min(F.struct(*STATION_KEY)).alias("lowest")
        )
        .select("*", F.monotonically_increasing_id().alias("id"), *to_cartesian())
    )
    points = sites.select("id", "weight", *AXES)
    neighbour_links = find_within_radius(
        points, points, radius_m, cell_limit=cell_limit
    ).links
    roles = neighbour_links.groupBy("id").agg(
        (F.sum("other_weight") > neighbours).alias("core")
    )
    sites = materialize(sites.join(roles, "id"))

    points = sites.select("id", "core", *AXES)
    core_neighbours = find_within_radius(
        points, points.filter("core"), radius_m, cell_limit=cell_limit
    )
    members = materialize(
        sites.join(_assign_cluster_labels(sites, core_neighbours), "id")
    )
    sizes = members.groupBy("label").agg(F.sum("weight").alias("cluster_size"))
    role = (
        F.when(F.col("core"), "core").when(~F.col("core"), "border").otherwise("noise")
    )
    return lookup_join(
        located, lookup_join(members, sizes, ["label"]), POSITION, "left"
    ).select(
        *STATION_KEY,
        role.alias("role"),
        F.col("label.network_id").alias("cluster_network_id"),
        F.col("label.station_id").alias("cluster_station_id"),
        "cluster_size",
    )


def assign_service_zones(
    stations: DataFrame,
    zone_size: int = 25,
    max_zones: int = 8,
    iterations: int = 10,
    task_points: int = TASK_POINTS,
) -> DataFrame:
    """Assign stations with valid coordinates to per-network zones by k-means on the unit sphere."""

    def get_zone_count(size: Column) -> Column:
        return F.least(F.ceil(size / zone_size), F.lit(max_zones))

    points = stations.filter(has_valid_coordinates()).select(
        *STATION_KEY, *to_cartesian(radius=1)
    )
    zoned = kmeans_per_group(
        points, "network_id", "station_id", get_zone_count, iterations, task_points
    )
    return zoned.drop(*AXES).toDF(*STATION_KEY, "zone", "zone_stations")


def _assign_cluster_labels(sites: DataFrame, core_neighbours: Neighbours) -> DataFrame:
    """Return the `id` and cluster `label` of each core and border site."""
    core_edges = core_neighbours.edges(F.col("core") & (F.col("id") > F.col("node")))
    core_sites = sites.filter("core").select("id", "lowest")
    components = materialize(label_components(core_sites, core_edges))
    labels = components.groupBy("component").agg(F.min("lowest").alias("label"))
    cores = lookup_join(components, labels, ["component"]).select("id", "label")

    # Border sites are below the core neighbour threshold, so expanding their boxes adds few rows.
    border_links = lookup_join(
        core_neighbours.links.filter(~F.col("core")),
        core_neighbours.members,
        ["node"],
        "left",
    )
    border_pairs = border_links.select(
        "id", F.coalesce("other_id", "node").alias("other_id")
    )
    labelled = lookup_join(border_pairs, cores.toDF("other_id", "label"), ["other_id"])
    return cores.unionByName(labelled.groupBy("id").agg(F.min("label").alias("label")))
