"""Coordinate and distance functions using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokemart.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")

Point = tuple[ColumnOrName, ColumnOrName]
"""A latitude and a longitude, in degrees."""

POSITION = ("latitude", "longitude")


def has_valid_coordinates(point: Point = POSITION) -> Column:
    """Check that coordinates are in range and not (0, 0), which feeds send for "unknown"."""
    latitude, longitude = map(as_column, point)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def distance_m(start: Point, end: Point) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    delta_lat, delta_lon = (
        F.radians(as_column(end_deg) - as_column(start_deg))
        for start_deg, end_deg in zip(start, end)
    )
    cos_lat_product = F.cos(F.radians(start[0])) * F.cos(F.radians(end[0]))
    haversine = F.sin(delta_lat / 2) ** 2 + cos_lat_product * F.sin(delta_lon / 2) ** 2
    # For antipodal points, rounding can push the haversine just above 1.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def tile_sort_keys(point: Point = POSITION) -> list[Column]:
    """Return sort keys for spatial locality, using successively finer tiles down to 1/64 degree."""
    coordinates = list(map(as_column, point))
    tiles = [
        F.floor(degrees * tiles_per_degree)
        for tiles_per_degree in (1, 4, 16, 64)
        for degrees in coordinates
    ]
    return tiles + coordinates


def to_cartesian(
    radius: float = EARTH_RADIUS_M, point: Point = POSITION
) -> list[Column]:
    """Convert a point to Cartesian x, y and z columns, avoiding date line and pole edge cases."""
    lat_rad, lon_rad = map(F.radians, point)
    axis_distance = radius * F.cos(lat_rad)
    return [
        (axis_distance * F.cos(lon_rad)).alias("x"),
        (axis_distance * F.sin(lon_rad)).alias("y"),
        (radius * F.sin(lat_rad)).alias("z"),
    ]
