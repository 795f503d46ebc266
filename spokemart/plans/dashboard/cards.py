"""The thirteen dashboard cards. Two read mart rows; the rest read the per-network `totals`.

Top-ten cards break ties by key, so results are deterministic across refreshes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.functions.columns import zero_if_null, sum_columns
from spokemart.functions.numbers import (
    DEPOT_BIKES,
    is_not_depot,
    percent,
    round_half_even,
    total_docks,
)
from spokemart.plans.mart.build import station_label

TOP_N = 10
# Minimum number of docks for a station's free-bike percentage to be meaningful.
LARGE_STATION_SLOTS = 20
# The dashboard's captions for "free bikes" and "free docks".
BIKES_CAPTION = "Свободные велосипеды"
DOCKS_CAPTION = "Свободные доки"


def filter_by_countries(df: DataFrame, countries: Sequence[str] | None) -> DataFrame:
    """Filter by country. If `countries` is None or empty, keep all rows, even null countries."""
    if isinstance(countries, str):
        raise TypeError("countries must be a list of country codes.")
    return df.filter(F.col("country").isin(list(countries))) if countries else df


def percent_without_stations() -> Column:
    """Aggregate network totals into the percentage of networks with no stations."""
    return percent(F.count_if(F.col("stations") == 0), F.count("*"), decimals=1)


def percent_stations_missing(count_col: str) -> Column:
    """Aggregate network totals into the percentage of stations not counted in `count_col`."""
    return percent(F.sum("stations") - F.sum(count_col), F.sum("stations"), decimals=2)


def large_stocked_stations(mart: DataFrame) -> DataFrame:
    """Return large stations with at least one bike, adding `total_slots` and rounded `free_pct`."""
    return (
        mart.withColumn("total_slots", total_docks("free_bikes", "empty_slots"))
        .filter(
            (F.col("free_bikes") >= 1) & (F.col("total_slots") >= LARGE_STATION_SLOTS)
        )
        .withColumn("free_pct", percent("free_bikes", "total_slots", decimals=1))
    )


def total_networks(totals: DataFrame) -> DataFrame:
    """The listed networks, with or without stations."""
    return totals.agg(F.count("*").alias("networks"))


def total_stations(totals: DataFrame) -> DataFrame:
    """Count the stations of listed networks, including depots."""
    return totals.agg(zero_if_null(F.sum("stations")).alias("stations"))


def pct_networks_without_stations(totals: DataFrame) -> DataFrame:
    """Return the percentage of networks without stations, to one decimal; null on empty input."""
    return totals.agg(percent_without_stations().alias("pct"))


def pct_unnamed_stations(totals: DataFrame) -> DataFrame:
    """Return the percentage of stations with a missing or blank name, to two decimals."""
    return totals.agg(percent_stations_missing("with_name").alias("pct"))


def pct_stations_without_bike_data(totals: DataFrame) -> DataFrame:
    """Return the percentage of null bike counts, to two decimals. Values <= 0 count as reported."""
    return totals.agg(percent_stations_missing("with_bikes").alias("pct"))


def bikes_and_docks(totals: DataFrame) -> DataFrame:
    """Sum free bikes and free docks, excluding depots (identified by bike count only)."""
    grand_totals = totals.agg(
        F.sum("free_bikes").alias(BIKES_CAPTION),
        F.sum("empty_slots").alias(DOCKS_CAPTION),
    )
    return grand_totals.unpivot([], [BIKES_CAPTION, DOCKS_CAPTION], "metric", "value")


def ebikes_by_country(totals: DataFrame) -> DataFrame:
    """Return the top countries by e-bike stations. `ebikes` is null, not 0, if never reported."""
    countries = totals.groupBy("country").agg(
        F.sum("with_ebikes").alias("stations_with_ebikes"),
        F.sum("ebikes_with_depots").alias("ebikes"),
    )
    return _top_n(countries, [F.desc("stations_with_ebikes")], "country")


def payment_by_city(totals: DataFrame) -> DataFrame:
    """Return the top cities by stations accepting cards, grouped by name regardless of country."""
    cities = totals.groupBy("city").agg(*sum_columns("with_card", "with_phone"))
    return _top_n(cities, [F.desc("with_card")], "city")


def top_networks(totals: DataFrame) -> DataFrame:
    """Return the largest networks, labelled `name — city`. The dash stays if a part is null."""
    label = F.concat_ws(
        " — ", *[F.coalesce(part, F.lit("")) for part in ("network_name", "city")]
    )
    largest = _top_n(totals, [F.desc("stations")], "network_id")
    return largest.select("network_id", label.alias("network"), "stations")


def top_countries(totals: DataFrame) -> DataFrame:
    """Return the top countries by station count. Null countries form their own group."""
    return _top_n(
        totals.groupBy("country").agg(*sum_columns("stations")),
        [F.desc("stations")],
        "country",
    )


def international_companies(totals: DataFrame) -> DataFrame:
    """Return the top companies by country count, deduplicating companies within each network."""
    listings = totals.select(
        F.explode(F.array_distinct("company")).alias("company"), "country"
    )
    companies = listings.groupBy("company").agg(
        F.count("*").alias("networks"), F.count_distinct("country").alias("countries")
    )
    return _top_n(companies, [F.desc("countries"), F.desc("networks")], "company")


def busiest_stations(mart: DataFrame) -> DataFrame:
    """Return the large stocked stations with the lowest rounded `free_pct`, largest first on ties."""
    order = [F.asc("free_pct"), F.desc("total_slots")]
    return _top_n(
        large_stocked_stations(mart), order, "network_id", "station_id"
    ).select(
        station_label().alias("network_station"),
        "city",
        "free_bikes",
        "total_slots",
        "free_pct",
    )


def station_grid(mart: DataFrame, depot_bikes: int = DEPOT_BIKES) -> DataFrame:
    """Aggregate non-depot stations and their bikes by country and 0.1-degree grid cell.

    Stations must have a latitude. If it is zero, they must also have a non-zero longitude.
    """
    latitude = F.col("station_latitude")
    longitude = F.col("station_longitude")
    is_mappable = latitude.isNotNull() & ((latitude != 0) | (longitude != 0))
    return (
        mart.filter(is_mappable & is_not_depot("free_bikes", depot_bikes))
        .groupBy(
            round_half_even(latitude, 1).alias("latitude"),
            round_half_even(longitude, 1).alias("longitude"),
            "country",
        )
        .agg(F.count("*").alias("stations"), F.sum("free_bikes").alias("bikes"))
    )


def _top_n(df: DataFrame, order: list[Column], *tiebreakers: str) -> DataFrame:
    return df.orderBy(*order, *map(F.asc_nulls_last, tiebreakers)).limit(TOP_N)
