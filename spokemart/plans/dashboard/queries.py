"""Entry points for the dashboard queries, computed directly from the base tables.

Single-card queries do not materialize the mart, so Spark reads and parses only the columns it
needs. For a stored mart, use `board.answer_cards`. Only listed networks are included; orphan
stations are excluded. `countries` is the dashboard filter. It is applied to networks first, so only
their stations are parsed, aggregated or ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokemart.operators.joins import lookup_join
from spokemart.plans.dashboard import board, cards, summaries
from spokemart.plans.dashboard.totals import aggregate_base_tables
from spokemart.plans.mart.build import (
    join_stations_to_networks,
    mart_rows,
    network_country,
    rename_station_columns,
)
from spokemart.sources.tables import read_tables
from spokemart.storage.scratch import resolve_output_folder
from spokemart.storage.tables import Table

Countries = Sequence[str] | None

# The dashboard's default country filter.
HOME_COUNTRIES = ("XA", "XC", "XE")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    countries: Countries = HOME_COUNTRIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute all thirteen cards, write their full results and return the plotted columns.

    The mart is written first, limited to the selected countries and required columns, and every
    card reads that version. Results are written in one atomic commit, so readers never see a
    partial refresh.
    """
    output = resolve_output_folder(spark, output_dir)
    mart = Table(spark, f"{output}/dashboard_mart", board.CARD_COLUMNS)
    version = mart.replace(mart_rows(*_base_tables(spark, data_dir, countries)))
    results = board.answer_cards(mart.read(version=version))
    tiles = Table(spark, f"{output}/dashboard", board.TILES)
    tiles.replace(board.union_card_results(results))
    return tiles.read().drop("detail")


def total_networks(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """The number of networks, with or without stations."""
    return cards.total_networks(_load_network_totals(spark, data_dir, countries))


def total_stations(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Count the stations of listed networks."""
    return cards.total_stations(_load_network_totals(spark, data_dir, countries))


def pct_networks_without_stations(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Return the percentage of networks with no station data."""
    return cards.pct_networks_without_stations(
        _load_network_totals(spark, data_dir, countries)
    )


def pct_unnamed_stations(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Return the percentage of stations whose name is missing or blank."""
    return cards.pct_unnamed_stations(_load_network_totals(spark, data_dir, countries))


def pct_stations_without_bike_data(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Return the percentage of stations that report no bike count."""
    return cards.pct_stations_without_bike_data(
        _load_network_totals(spark, data_dir, countries)
    )


def bikes_and_docks(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Sum free bikes and free docks, excluding depots (1,000 bikes or more)."""
    return cards.bikes_and_docks(_load_network_totals(spark, data_dir, countries))


def station_grid(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Aggregate stations and free bikes by country and 0.1-degree grid cell, excluding depots."""
    return cards.station_grid(_stations(spark, data_dir, countries))


def ebikes_by_country(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Return the ten countries with the most e-bike stations, and their e-bike totals."""
    return cards.ebikes_by_country(_load_network_totals(spark, data_dir, countries))


def payment_by_city(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Return the top ten cities by stations accepting cards, and how many accept phone payment."""
    return cards.payment_by_city(_load_network_totals(spark, data_dir, countries))


def top_networks(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Return the ten networks with the most stations."""
    return cards.top_networks(_load_network_totals(spark, data_dir, countries))


def top_countries(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Return the ten countries with the most stations."""
    return cards.top_countries(_load_network_totals(spark, data_dir, countries))


def busiest_stations(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Return the ten non-empty stations with 20+ docks and the lowest percentage of free bikes."""
    return cards.busiest_stations(_stations(spark, data_dir, countries))


def international_companies(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Return the ten operators present in the most countries."""
    return cards.international_companies(
        _load_network_totals(spark, data_dir, countries)
    )


def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the dashboard's headline metrics for each value of the country filter."""
    return summaries.country_scorecard(_load_network_totals(spark, data_dir))


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stations, bikes and docks at the network, city, country and world levels."""
    return summaries.availability_rollup(_load_network_totals(spark, data_dir))


def busiest_stations_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's ten large stations with the lowest percentage of free bikes."""
    return summaries.busiest_stations_per_network(_stations(spark, data_dir))


def _load_network_totals(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    return aggregate_base_tables(*_base_tables(spark, data_dir, countries))


def _stations(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    networks, stations = _base_tables(spark, data_dir, countries)
    return join_stations_to_networks(networks, rename_station_columns(stations))


def _base_tables(
    spark: SparkSession, data_dir: str, countries: Countries
) -> list[DataFrame]:
    """Read the unparsed networks and stations, filtered to the selected countries."""
    networks, stations = read_tables(spark, data_dir, "networks", "stations")
    if not countries:
        return [networks, stations]
    filtered = cards.filter_by_countries(
        networks.withColumn("country", network_country()), countries
    )
    ids = filtered.select(F.col("id").alias("network_id"))
    return [
        filtered.drop("country"),
        lookup_join(stations, ids, ["network_id"], "left_semi"),
    ]
