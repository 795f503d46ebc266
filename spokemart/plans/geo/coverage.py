"""Coverage area within walking distance of each network's stations."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.functions.geo import EARTH_RADIUS_M, POSITION, has_valid_coordinates
from spokemart.functions.numbers import is_not_depot
from spokemart.operators.array_tasks import covered_areas

# Number of strips across a station's circular buffer. This bounds the estimation error at 1%.
_STRIPS = 100


def compute_walkable_area(stations: DataFrame, radius_m: float = 500) -> DataFrame:
    """Count non-depot `stations` with valid coordinates per network, and estimate their `area_km2`.

    The Earth is divided into narrow latitude strips. On a strip's centre line, each station's
    buffer covers one longitude interval, and the union of those intervals is measured exactly.

    Only coordinates are shuffled, to the tiles that their buffers overlap; intervals stay local to
    a task. A tile is one buffer diameter high and one degree wide, which also handles wrapping at
    the antimeridian.
    """
    eligible = stations.filter(has_valid_coordinates() & is_not_depot("bikes")).select(
        "network_id", *POSITION
    )
    radius_rad = radius_m / EARTH_RADIUS_M
    num_strips = math.ceil(math.pi / (2 * radius_rad / _STRIPS))
    strip_height = math.pi / num_strips

    colatitude = F.radians(90 - F.col("latitude"))
    first = F.greatest(F.floor((colatitude - radius_rad) / strip_height), F.lit(0))
    last = F.least(
        F.floor((colatitude + radius_rad) / strip_height), F.lit(num_strips - 1)
    )
    excludes_pole = F.radians(90 - F.abs("latitude")) > radius_rad
    sin_half_width = F.least(math.sin(radius_rad) / F.sin(colatitude), F.lit(1.0))
    half_width = F.when(excludes_pole, F.degrees(F.asin(sin_half_width))).otherwise(
        180.0
    )
    west = F.col("longitude") - half_width
    east = F.col("longitude") + half_width
    lon_offset = F.col("longitude") - F.col("degree")
    centre = F.struct(colatitude.alias("from_pole"), lon_offset.alias("from_edge"))
    tiles = (
        eligible.distinct()
        .withColumn(
            "top", F.explode(F.sequence(first - first % _STRIPS, last, F.lit(_STRIPS)))
        )
        .withColumn("degree", F.explode(F.sequence(F.floor(west), F.floor(east))))
        .groupBy("network_id", "top", F.pmod("degree", 360).alias("meridian"))
        .agg(F.collect_list(centre).alias("centres"))
    )

    compute_areas = partial(covered_areas, radius_rad, strip_height, _STRIPS)
    area_km2 = F.col("area") * (EARTH_RADIUS_M / 1000) ** 2
    tile_areas = tiles.mapInArrow(
        compute_areas, f"{tiles.drop('centres').schema.toDDL()}, area double"
    )
    # Cast to decimal so that the sum does not depend on row order.
    tile_areas = tile_areas.withColumn("area", area_km2.cast("decimal(24, 15)"))
    areas = tile_areas.groupBy("network_id").agg(
        F.sum("area").cast("double").alias("area_km2")
    )
    return (
        eligible.groupBy("network_id")
        .agg(F.count("*").alias("stations"))
        .join(areas, "network_id")
    )
