"""Test how dashboard cards handle outliers, nulls and the country filter."""

import json

import pytest

from spokemart.plans.dashboard import board, cards, queries, summaries
from spokemart.plans.dashboard.totals import aggregate_base_tables, aggregate_mart
from spokemart.plans.mart.build import mart_rows
from spokemart.schemas import MART
from spokemart.sources.tables import read_tables
from spokemart.storage.scratch import materialize
from spokemart.storage.tables import Table
from tests.support import assert_same_rows, create_df, rows_of


@pytest.fixture
def mart_of(spark):
    def build_mart(*rows):
        keyed_rows = (
            {"network_id": "n", "station_id": str(i), **row}
            for i, row in enumerate(rows)
        )
        return create_df(spark, MART, keyed_rows)

    return build_mart


@pytest.fixture(scope="module")
def mart(spark, sample_dir):
    return materialize(
        mart_rows(*read_tables(spark, sample_dir, "networks", "stations"))
    )


def test_bike_threshold_excludes_depots_from_bike_and_dock_totals(mart_of):
    bike_counts = (999, 1000, 172_000, -3, None)
    mart = mart_of(
        *({"free_bikes": bikes, "empty_slots": 2000} for bikes in bike_counts)
    )
    assert dict(rows_of(cards.bikes_and_docks(aggregate_mart(mart)))) == {
        cards.BIKES_CAPTION: 996,
        cards.DOCKS_CAPTION: 6000,
    }
    lower_threshold_df = cards.bikes_and_docks(aggregate_mart(mart, depot_bikes=500))
    assert dict(rows_of(lower_threshold_df))[cards.BIKES_CAPTION] == -3


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_base_table_totals_match_mart_totals(spark, request, tables):
    base_tables = read_tables(
        spark, request.getfixturevalue(tables), "networks", "stations"
    )
    assert rows_of(aggregate_base_tables(*base_tables)) == rows_of(
        aggregate_mart(mart_rows(*base_tables))
    )


def test_unreported_ebikes_are_null_not_zero(mart_of):
    totals_df = aggregate_mart(
        mart_of({"country": "silent"}, {"country": "zero", "ebikes": 0})
    )
    assert rows_of(cards.ebikes_by_country(totals_df)) == [
        ("silent", 0, None),
        ("zero", 0, 0),
    ]


def test_station_grid_drops_only_possible_null_island_points(mart_of):
    points = [(0.0, 0.0), (0.0, None), (None, 5.0), (0.0, 5.0), (5.0, None)]
    mart = mart_of(
        *({"station_latitude": lat, "station_longitude": lon} for lat, lon in points)
    )
    assert_same_rows(
        rows_of(cards.station_grid(mart), "latitude", "longitude"), points[3:]
    )


def test_top_ten_is_sorted_and_breaks_ties_by_key(mart_of):
    mart = mart_of(
        *({"country": country} for country in [None, *"lkjihgfedcba", "z", "z"])
    )
    top_countries_df = cards.top_countries(aggregate_mart(mart))
    assert [row.country for row in top_countries_df.collect()] == list("zabcdefghi")


def test_country_filter_keeps_nulls_only_when_unset(mart_of):
    mart = mart_of({"country": "XA"}, {"country": "x'); --"}, {})
    row_counts = [
        cards.filter_by_countries(mart, c).count()
        for c in (None, [], ["XA"], ["x'); --", "xa"])
    ]
    assert row_counts == [3, 3, 1, 1]
    with pytest.raises(TypeError):
        cards.filter_by_countries(mart, "XA")


def test_unknown_country_returns_zero_counts_and_null_percentages(mart):
    results = board.answer_cards(mart, ["nowhere"])
    assert (
        rows_of(results["total_networks"])
        == rows_of(results["total_stations"])
        == [(0,)]
    )
    assert rows_of(results["pct_unnamed_stations"]) == [(None,)]
    assert rows_of(results["top_networks"]) == []


def test_scorecard_matches_filtered_cards(mart):
    results = board.answer_cards(mart, ["XB"])
    scalar_values = [df.first()[0] for df in list(results.values())[:5]]
    totals = [row.value for row in results["bikes_and_docks"].collect()]
    scorecard_df = summaries.country_scorecard(aggregate_mart(mart)).filter(
        "country = 'XB'"
    )
    assert rows_of(scorecard_df) == [("XB", *scalar_values, *totals)]


def test_refresh_stores_full_rows_for_each_card(spark, sample_dir, mart, tmp_path):
    queries.dashboard_refresh(
        spark, sample_dir, countries=None, output_dir=str(tmp_path)
    )
    tiles = Table(spark, f"{tmp_path}/dashboard", board.TILES).read().collect()
    assert {tile.card for tile in tiles} == set(board.CARDS)
    stored_rows = [
        tuple(json.loads(t.detail).values()) for t in tiles if t.card == "station_grid"
    ]
    assert_same_rows(stored_rows, rows_of(cards.station_grid(mart)))
