"""Card metrics pre-aggregated by country, city and network, so filtering needs no rescan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.functions.columns import zero_if_null, sum_columns
from spokemart.operators.ranking import top_n_per_key
from spokemart.plans.dashboard import cards


def country_scorecard(totals: DataFrame) -> DataFrame:
    """Compute the single-value card metrics for each country."""
    return totals.groupBy("country").agg(
        F.count("*").alias("networks"),
        F.sum("stations").alias("stations"),
        cards.percent_without_stations().alias("pct_without_stations"),
        cards.percent_stations_missing("with_name").alias("pct_unnamed"),
        cards.percent_stations_missing("with_bikes").alias("pct_without_bikes"),
        F.sum("free_bikes").alias("free_bikes"),
        F.sum("empty_slots").alias("free_docks"),
    )


def availability_rollup(totals: DataFrame) -> DataFrame:
    """Roll up by network, city, country and world. `grain` separates subtotals from null keys."""
    dimensions = ("country", "city", "network_id")
    measures = ("free_bikes", "empty_slots", "ebikes")
    grain = (
        F.when(F.grouping("country") == 1, "world")
        .when(F.grouping("city") == 1, "country")
        .when(F.grouping("network_id") == 1, "city")
        .otherwise("network")
    )
    # A rollup of empty input has no grand total. An all-null row forces one and changes no result.
    null_row = totals.sparkSession.range(1).select()
    return (
        totals.unionByName(null_row, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            F.count("stations").alias("networks"),
            zero_if_null(F.sum("stations")).alias("stations"),
            *sum_columns(*measures),
        )
        .filter((F.col("networks") > 0) | (F.col("grain") == "world"))
        .select("grain", *dimensions, "networks", "stations", *measures)
    )


def busiest_stations_per_network(
    mart: DataFrame, count: int = cards.TOP_N
) -> DataFrame:
    """Return the `count` busiest stations per network, ranked as in the busiest stations card."""
    order = ["free_pct", F.desc("total_slots"), "station_id"]
    return top_n_per_key(
        cards.large_stocked_stations(mart), ["network_id"], order, count
    ).select(
        "network_id",
        "place",
        "station_id",
        "station_name",
        "free_bikes",
        "total_slots",
        "free_pct",
    )
