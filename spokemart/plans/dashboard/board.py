"""Compute all dashboard cards in a single refresh."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.plans.dashboard import cards
from spokemart.plans.dashboard.totals import aggregate_mart
from spokemart.schemas import MART
from spokemart.storage.scratch import materialize

TILES = {"card": "string", "label": "string", "value": "double", "detail": "string"}

# The mart columns required by the cards.
_READ = """network_id network_name city country company station_id station_name station_latitude
    station_longitude free_bikes empty_slots ebikes has_ebikes payment"""
CARD_COLUMNS = {name: MART[name] for name in _READ.split()}


@dataclass(frozen=True)
class Card:
    """A card's query function and the result columns to plot."""

    answer: Callable[[DataFrame], DataFrame]
    value: str
    label: str | None = None
    needs_stations: bool = False


CARDS = {
    "total_networks": Card(cards.total_networks, "networks"),
    "total_stations": Card(cards.total_stations, "stations"),
    "pct_networks_without_stations": Card(cards.pct_networks_without_stations, "pct"),
    "pct_unnamed_stations": Card(cards.pct_unnamed_stations, "pct"),
    "pct_stations_without_bike_data": Card(cards.pct_stations_without_bike_data, "pct"),
    "bikes_and_docks": Card(cards.bikes_and_docks, "value", "metric"),
    "station_grid": Card(
        cards.station_grid, "stations", "country", needs_stations=True
    ),
    "ebikes_by_country": Card(
        cards.ebikes_by_country, "stations_with_ebikes", "country"
    ),
    "payment_by_city": Card(cards.payment_by_city, "with_card", "city"),
    "top_networks": Card(cards.top_networks, "stations", "network_id"),
    "top_countries": Card(cards.top_countries, "stations", "country"),
    "busiest_stations": Card(
        cards.busiest_stations, "free_pct", "network_station", needs_stations=True
    ),
    "international_companies": Card(
        cards.international_companies, "countries", "company"
    ),
}


def answer_cards(
    mart: DataFrame, countries: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Return each card's full result by name, using the same stored mart and country filter.

    Most cards share the network totals, so the mart is scanned three times instead of thirteen.
    """
    filtered = cards.filter_by_countries(mart, countries)
    totals = materialize(aggregate_mart(filtered))
    return {
        name: card.answer(filtered if card.needs_stations else totals)
        for name, card in CARDS.items()
    }


def union_card_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union all card results into one table, serializing each full row as JSON in `detail`."""
    detail = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    tiles = []
    for name, card_df in results.items():
        label = CARDS[name].label or F.lit("")
        value = F.col(CARDS[name].value).cast("double")
        tiles.append(card_df.select(F.lit(name), label, value, detail))
    return reduce(DataFrame.union, tiles).toDF(*TILES)
