"""Shortest-path hop counts from each network's hub to its stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.functions.geo import (
    POSITION,
    to_cartesian,
    has_valid_coordinates,
    tile_sort_keys,
)
from spokemart.functions.numbers import floor_div, is_not_depot, total_docks
from spokemart.operators.graphs import (
    CHUNK_EDGES,
    distances_within_blocks,
    shortest_distances,
)
from spokemart.operators.joins import lookup_join
from spokemart.operators.proximity import CELL_LIMIT, find_within_radius
from spokemart.operators.ranking import number_rows
from spokemart.schemas import STATION_KEY
from spokemart.storage.scratch import materialize

BLOCK_SITES = 4_000

_SITE_KEY = [*POSITION, "network_id"]


def hops_from_hub(
    stations: DataFrame,
    hop_m: float = 1_000,
    block_sites: int = BLOCK_SITES,
    cell_limit: int = CELL_LIMIT,
    chunk_edges: int = CHUNK_EDGES,
) -> DataFrame:
    """Compute the minimum `hops` from the network's largest station, or null if unreachable.

    Depots are excluded. Co-located stations form one site, and large networks are partitioned into
    compact blocks of `block_sites` sites so that no task has to hold an entire large network.
    """
    docks = total_docks("bikes", "free")
    hub_rank = F.struct(
        docks.isNull().alias("unknown"), (-docks).alias("smallness"), "station_id"
    )
    valid_stations = stations.filter(has_valid_coordinates() & is_not_depot("bikes"))
    ranked_sites = valid_stations.groupBy(*_SITE_KEY).agg(F.min(hub_rank).alias("rank"))
    sites = materialize(_assign_blocks(ranked_sites, block_sites))

    single_block = sites.filter(~F.col("divided"))
    multi_block = sites.filter(F.col("divided"))
    distances = distances_within_blocks(
        _build_ride_edges(single_block, hop_m, cell_limit), _select_hubs(single_block)
    )
    if not multi_block.isEmpty():
        ride_edges = _build_ride_edges(multi_block, hop_m, cell_limit)
        multi_block_distances = shortest_distances(
            ride_edges, _select_hubs(multi_block), chunk_edges
        )
        distances = distances.select(*multi_block_distances.columns).union(
            multi_block_distances
        )
    reachable_sites = sites.select(*_SITE_KEY, "node").join(distances, "node")

    hub_id = F.col("rank.station_id")
    distance = F.col("distance")
    # A station co-located with the hub still counts as one hop away.
    hops = F.when((distance == 0) & (F.col("station_id") != hub_id), 1).otherwise(
        distance
    )
    return lookup_join(
        lookup_join(valid_stations, reachable_sites, _SITE_KEY, "left"),
        _select_hubs(sites),
        ["network_id"],
    ).select(
        *STATION_KEY, hub_id.alias("hub_station_id"), hops.cast("int").alias("hops")
    )


def _assign_blocks(sites: DataFrame, block_sites: int) -> DataFrame:
    """Assign each site a `node` id and a `block`, and flag multi-block networks as `divided`."""
    # If a hash collision puts two networks in one block, their node ids still keep them separate.
    first_block = F.shiftright(F.xxhash64("network_id"), 1)
    return number_rows(sites, ["network_id"], tile_sort_keys()).select(
        *sites.columns,
        F.col("row_id").alias("node"),
        (first_block + floor_div(F.col("position"), block_sites)).alias("block"),
        (F.col("group_size") > block_sites).alias("divided"),
    )


def _select_hubs(sites: DataFrame) -> DataFrame:
    """Return the `rank`, `node` and `block` of each network's top-ranked site."""
    hub = F.min(F.struct("rank", "node", "block")).alias("hub")
    return sites.groupBy("network_id").agg(hub).select("network_id", "hub.*")


def _build_ride_edges(sites: DataFrame, hop_m: float, cell_limit: int) -> DataFrame:
    """Build edges of cost 1 per ride to a site or box of sites, and 0 from a box to its members."""
    points = sites.select(
        F.col("node").alias("id"),
        "block",
        F.col("network_id").alias("scope"),
        *to_cartesian(),
    )
    neighbours = find_within_radius(points, points, hop_m, cell_limit=cell_limit)
    ride_edges = neighbours.links.select("block", "id", "node", F.lit(1))
    members = neighbours.members.toDF("node", "id").join(points, "id")
    member_edges = members.select("block", "node", "id", F.lit(0))
    return ride_edges.union(member_edges).toDF("block", "src", "dst", "cost")
