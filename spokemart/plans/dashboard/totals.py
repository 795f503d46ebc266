"""Per-network totals, used by eleven of the thirteen cards.

Stations are partially aggregated within each task, so later shuffles and joins scale with the
number of networks, regardless of how many stations a network has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.functions.columns import alias_columns
from spokemart.functions.numbers import DEPOT_BIKES, is_not_depot
from spokemart.plans.mart.build import (
    transform_networks,
    rename_station_columns,
    flatten_extra,
)

_NETWORK_COLUMNS = ("network_id", "network_name", "city", "country", "company")


def aggregate_mart(mart: DataFrame, depot_bikes: int = DEPOT_BIKES) -> DataFrame:
    """Aggregate a stored mart into one row of totals per network."""
    return mart.groupBy(*_NETWORK_COLUMNS).agg(
        *alias_columns(_count_aggregates() | _sum_aggregates(depot_bikes))
    )


def aggregate_base_tables(
    networks: DataFrame, stations: DataFrame, depot_bikes: int = DEPOT_BIKES
) -> DataFrame:
    """Compute the same totals as `aggregate_mart`, aggregating stations before the join."""
    counts = _count_aggregates()
    parsed = flatten_extra(
        rename_station_columns(stations), "ebikes", "has_ebikes", "payment"
    )
    totals = parsed.groupBy("network_id").agg(
        *alias_columns(counts | _sum_aggregates(depot_bikes))
    )
    network_dim = transform_networks(networks).select(*_NETWORK_COLUMNS)
    return network_dim.join(totals, "network_id", "left").fillna(0, list(counts))


def _count_aggregates() -> dict[str, Column]:
    """Return station count expressions. Depots are counted; placeholder rows are not."""
    return {
        "stations": F.count("station_id"),
        "with_name": F.count_if(F.col("station_name") != ""),
        "with_bikes": F.count("free_bikes"),
        "with_ebikes": F.count_if("has_ebikes"),
        "with_card": F.count_if(F.array_contains("payment", "creditcard")),
        "with_phone": F.count_if(F.array_contains("payment", "phone")),
    }


def _sum_aggregates(depot_bikes: int) -> dict[str, Column]:
    """Return sum expressions, null if unreported. Only `ebikes_with_depots` includes depots."""
    not_depot = is_not_depot("free_bikes", depot_bikes)
    measures = ("free_bikes", "empty_slots", "ebikes")
    sums = {name: F.sum(F.when(not_depot, F.col(name))) for name in measures}
    return sums | {"ebikes_with_depots": F.sum("ebikes")}
