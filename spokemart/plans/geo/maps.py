"""Data for maps: grids at several zoom levels and a sample of points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.functions.geo import POSITION, has_valid_coordinates
from spokemart.functions.numbers import is_not_depot
from spokemart.operators.joins import lookup_join
from spokemart.operators.ranking import top_n_per_key
from spokemart.plans.mart.build import join_stations_to_networks
from spokemart.schemas import STATION_KEY


def get_mappable_stations(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Return stations of listed networks that have valid coordinates, excluding depots."""
    return join_stations_to_networks(
        networks, stations.filter(has_valid_coordinates() & is_not_depot("bikes"))
    )


def build_grid_pyramid(
    stations: DataFrame, levels: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Return totals and the largest network per non-empty grid cell, at each decimal precision.

    Every level rounds the original coordinates, since double rounding could assign the wrong cell.
    """
    cell_key = ("decimals", "lat_cell", "lon_cell")
    largest = F.min(F.struct(-F.col("stations"), "network_id"))
    return (
        stations.select(
            "network_id", "bikes", F.inline(F.array(*map(_grid_cell, levels)))
        )
        .groupBy(*cell_key, "network_id")
        .agg(F.count("*").alias("stations"), F.sum("bikes").alias("bikes"))
        .groupBy(*cell_key)
        .agg(
            F.sum("stations").alias("stations"),
            F.count("*").alias("networks"),
            F.sum("bikes").alias("bikes"),
            largest["network_id"].alias("top_network"),
        )
    )


def sample_by_country(stations: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Return a stratified sample of up to `size` stations per country, with a sampling `weight`.

    Selecting the lowest key hashes gives a uniform sample within each country that is independent
    of row order and mostly stable when stations are added or removed.
    """
    key_hash = F.xxhash64(F.lit(seed), *STATION_KEY)
    sampled = top_n_per_key(stations, ["country"], [key_hash, *STATION_KEY], size)
    weight = F.col("count") / F.least("count", F.lit(size))
    return lookup_join(
        sampled, stations.groupBy("country").count(), ["country"]
    ).select(*STATION_KEY, "country", *POSITION, "bikes", weight.alias("weight"))


def _grid_cell(decimals: int) -> Column:
    lat_cell, lon_cell = (
        F.rint(F.col(name) * 10.0**decimals).cast("int") for name in POSITION
    )
    level = F.lit(decimals).alias("decimals")
    return F.struct(level, lat_cell.alias("lat_cell"), lon_cell.alias("lon_cell"))
