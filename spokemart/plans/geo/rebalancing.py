"""Plan van transfers from stations with a bike surplus to nearby stations with a deficit."""

from __future__ import annotations

from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.columns import zero_if_null
from spokemart.functions.geo import AXES, to_cartesian, has_valid_coordinates
from spokemart.functions.numbers import is_plausible_bike_count
from spokemart.operators.joins import lookup_join
from spokemart.operators.proximity import find_nearest_candidates
from spokemart.operators.ranking import first_per_key, top_n_per_key
from spokemart.schemas import STATION_KEY
from spokemart.storage.scratch import materialize

MAX_MOVE_M = 1_000

# Bike and free dock counts are below 1,000, so no station can serve more partners than this.
_MAX_PARTNERS = 500

# If more stations than this request one partner, the next pass splits them into hash buckets (lanes).
_REQUESTERS_PER_LANE = 8


def plan_moves(stations: DataFrame, max_move_m: float = MAX_MOVE_M) -> DataFrame:
    """Compute how many `bikes` to move between pairs of stations in the same network.

    A station's surplus or deficit is measured against half its docks. It never sends or receives
    more than that, and no move exceeds `max_move_m`. The plan is maximal: once it is applied, no
    station with a surplus is within that distance of one with a deficit.

    In each pass, stations on one side send a request to their nearest partner, which serves the
    nearest requesters first. Stations with invalid coordinates or implausible counts are excluded.
    """
    surplus = ((F.col("bikes") - F.col("free")) / 2).cast("bigint").alias("spare")
    valid_stations = stations.filter(
        has_valid_coordinates()
        & is_plausible_bike_count("bikes")
        & is_plausible_bike_count("free")
    )
    unbalanced = valid_stations.select(
        *STATION_KEY, *to_cartesian(), surplus, F.lit(1).alias("lanes")
    )
    unbalanced = materialize(unbalanced.filter(F.col("spare") != 0))
    pass_results = []
    for requesters_have_surplus in cycle((False, True)):
        pass_results.append(
            materialize(
                _match_requests(unbalanced, requesters_have_surplus, max_move_m)
            )
        )
        unbalanced = materialize(_get_unbalanced_stations(unbalanced, pass_results[-1]))
        if unbalanced.isEmpty():
            break
    moves = reduce(DataFrame.union, pass_results).filter(F.col("bikes") > 0)
    return moves.select(
        "network_id", "from_station_id", "to_station_id", "bikes", "distance_m"
    )


def _match_requests(
    unbalanced: DataFrame, requesters_have_surplus: bool, max_move_m: float
) -> DataFrame:
    """Return one pass's requests, each with its allocated `bikes` and queue position (`place`)."""
    scope = F.struct("network_id", F.pmod(F.xxhash64("station_id", "lanes"), "lanes"))
    points = unbalanced.withColumn("scope", scope).drop("lanes")
    is_requester = (F.col("spare") > 0) == requesters_have_surplus
    # Deduplicate co-located partners, since distance ties always resolve to the lowest id.
    partners = first_per_key(
        points.filter(~is_requester), [*AXES, "scope"], ["station_id"]
    )
    candidates = find_nearest_candidates(
        points.filter(is_requester), partners, max_move_m, 1
    )

    distance_mm = F.rint(F.col("distance_m") * 1000)
    partner_key = ["network_id", "other_station_id"]
    requests = first_per_key(candidates, STATION_KEY, [distance_mm, "other_station_id"])
    queue = top_n_per_key(
        requests, partner_key, [distance_mm, "station_id"], _MAX_PARTNERS
    )
    demand = F.abs("spare")
    prior_demand = (
        F.sum(demand).over(Window.partitionBy(*partner_key).orderBy("place")) - demand
    )
    allocated = F.greatest(
        F.least(demand, F.abs("other_spare") - prior_demand), F.lit(0)
    )
    source_col, destination_col = ("station_id", "other_station_id")[
        :: 1 if requesters_have_surplus else -1
    ]
    return queue.select(
        "network_id",
        F.col(source_col).alias("from_station_id"),
        F.col(destination_col).alias("to_station_id"),
        allocated.alias("bikes"),
        "distance_m",
        "place",
    )


def _get_unbalanced_stations(unbalanced: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the stations that remain unbalanced in networks where moves may still be possible.

    Lanes (hash buckets) prevent many requesters from contending for one partner at a time. A
    network has converged only when a single-lane pass finds no matches.
    """
    station_deltas = F.stack(
        F.lit(2), "from_station_id", -F.col("bikes"), "to_station_id", "bikes"
    )
    changes = requests.select(
        "network_id", station_deltas.alias("station_id", "change")
    )
    changes = changes.groupBy(*STATION_KEY).agg(F.sum("change").alias("change"))
    queue_lengths = requests.groupBy("network_id").agg(
        F.max("place").alias("longest_queue")
    )
    estimated_requesters = F.col("lanes") * F.col("longest_queue")
    lane_count = F.when(
        F.col("longest_queue") > _REQUESTERS_PER_LANE // 2,
        F.ceil(estimated_requesters / _REQUESTERS_PER_LANE),
    )
    return (
        lookup_join(
            unbalanced.join(changes, list(STATION_KEY), "left"),
            queue_lengths,
            ["network_id"],
            "left",
        )
        .filter(F.isnotnull("longest_queue") | (F.col("lanes") > 1))
        .withColumn("spare", F.col("spare") + zero_if_null("change"))
        .withColumn("lanes", lane_count.otherwise(1))
        .filter(F.col("spare") != 0)
        .select(unbalanced.columns)
    )
