"""Test query boundary values, ties and null handling against hand-computed expected rows.

The malformed JSON in these cases is synthetic.
"""

import json
from datetime import date, datetime, timedelta

import pytest

from spokemart.catalog import discover_queries
from tests.odd_rows import place
from tests.support import assert_same_rows, rows_of, write_tables

D2, D3, D4, D5, D9 = (date(2026, 3, day) for day in (2, 3, 4, 5, 9))


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks all or selected columns."""

    def assert_query_rows(name, expected, columns="", **tables):
        result = discover_queries()[name](spark, write_tables(tmp_path, **tables))
        assert_same_rows(rows_of(result, *columns.split()), expected)

    return assert_query_rows


def network(name, country="XA", city="Aville", **values):
    return {"id": name, "location": place(country, city), **values}


def station(network_id, station_id, extra=None, **values):
    return {
        "network_id": network_id,
        "station_id": str(station_id),
        "extra": extra and json.dumps(extra),
        **values,
    }


def records(*rows):
    """Build sequentially numbered station records for network `n` from (load date, ID, values)."""
    return [
        {
            "record_id": record_id,
            "load_date": load_date,
            "network_id": "n",
            "id": station_id,
            **values,
        }
        for record_id, (load_date, station_id, values) in enumerate(rows)
    ]


def at(hours):
    return datetime(2026, 3, 2) + timedelta(hours=hours)


def polls(*rows):
    """Build sequentially numbered polls for one station from (hour offset from D2, *counters)."""
    return [
        (i, "n", "s", at(hours), at(hours), *counters)
        for i, (hours, *counters) in enumerate(rows)
    ]


def test_payment_by_city(expect):
    expect(
        "payment_by_city",
        [("Twin", 2, 1), (None, 0, 1), ("Bare", 0, 0)],
        networks=[
            network("a", "XA", "Twin"),
            network("b", "XB", " Twin "),
            network("c", city=None),
            network("d", city="Bare"),
        ],
        stations=[
            station("a", 1, {"payment": ["creditcard", "creditcard", "phone"]}),
            station("b", 1, {"payment": [" creditcard ", None]}),
            station("b", 2, {"payment": "creditcard"}),
            station("c", 1, {"payment": ["CreditCard", "phone"]}),
            station("orphan", 1, {"payment": ["creditcard"]}),
        ],
    )


def test_top_networks(expect):
    expect(
        "top_networks",
        [
            ("z", "Zed — Aville", 2),
            ("y", " — ", 1),
            *((name, " — Aville", 0) for name in "abcdefgh"),
        ],
        networks=[
            *map(network, "jihgfedcba"),
            network("z") | {"name": " Zed "},
            {"id": "y"},
        ],
        stations=[
            station("z", 1),
            station("z", 2),
            station("y", 1),
            *(station("orphan", i) for i in range(5)),
        ],
    )


def test_busiest_stations_overall_and_per_network(expect):
    counters = {
        "twenty": (1, 19),
        "nineteen": (1, 18),
        "empty": (0, 50),
        "unreported": (30, None),
        "rounds to five": (49, 940),
        "larger": (50, 950),
        "huge": (2**31 - 1, 2**31 - 1),
    }
    stations = [
        station("a", x, name=x, bikes=bikes, free=free)
        for x, (bikes, free) in counters.items()
    ]
    ranked = [
        ("larger", 50, 1000, 5.0),
        ("rounds to five", 49, 989, 5.0),
        ("twenty", 1, 20, 5.0),
        ("huge", 2**31 - 1, 2**32 - 2, 50.0),
    ]
    tables = {
        "networks": [network("a")],
        "stations": [*stations, station("orphan", 1, bikes=1, free=99)],
    }
    expect(
        "busiest_stations",
        [(x, "Aville", *metrics) for x, *metrics in ranked],
        **tables,
    )

    tables["networks"].append(network("b"))
    tables["stations"] += [station("b", x, bikes=1, free=99) for x in "kjihgfedcba"]
    expected = [("a", rank, row[0], *row) for rank, row in enumerate(ranked, 1)]
    expected += [
        ("b", rank, x, None, 1, 100, 1.0) for rank, x in enumerate("abcdefghij", 1)
    ]
    expect("busiest_stations_per_network", expected, **tables)
    expect("busiest_stations", [("", "Aville", 1, 100, 1.0)] * 10, **tables)


def test_international_companies(expect):
    listings = [
        ("XA", ["Wide", " Wide ", "Deep"]),
        ("XB", ["Wide"]),
        ("XA", ["Deep", *"jihgfedcba"]),
        (None, ["Deep"]),
        ("XC", "Wide"),
    ]
    expect(
        "international_companies",
        [("Wide", 2, 2), ("Deep", 3, 1), *((name, 1, 1) for name in "abcdefgh")],
        networks=[
            network(str(i), country, company=json.dumps(names))
            for i, (country, names) in enumerate(listings)
        ],
    )


def test_availability_rollup(expect):
    located_totals = (1, 3, 998, 7, 2)
    empty_totals = (1, 0, None, None, None)
    expect(
        "availability_rollup",
        [
            ("network", "XA", "Aville", "a", *located_totals),
            ("city", "XA", "Aville", None, *located_totals),
            ("country", "XA", None, None, *located_totals),
            ("network", None, None, "b", *empty_totals),
            ("city", None, None, None, *empty_totals),
            ("country", None, None, None, *empty_totals),
            ("world", None, None, None, 2, 3, 998, 7, 2),
        ],
        networks=[network("a"), {"id": "b"}],
        stations=[
            station("a", 1, {"ebikes": 2}, bikes=999),
            station("a", 2, {"ebikes": 9}, bikes=1000, free=9),
            station("a", 3, {"ebikes": "9"}, bikes=-1, free=7),
            station("orphan", 1, bikes=5),
        ],
    )


def test_map_grid_pyramid(expect):
    points = [
        ("b", 0.5, -2),
        ("a", 0.25, None),
        ("a", 0.25, 1000),
        ("orphan", 0.25, 1),
        ("a", 91.0, 1),
    ]
    expect(
        "map_grid_pyramid",
        [
            (0, 0, 2, 2, 2, -2, "a"),
            (1, 5, 15, 1, 1, -2, "b"),
            (1, 2, 15, 1, 1, None, "a"),
            (2, 50, 150, 1, 1, -2, "b"),
            (2, 25, 150, 1, 1, None, "a"),
        ],
        networks=map(network, "ab"),
        stations=[
            station(network_id, i, latitude=lat, longitude=1.5, bikes=bikes)
            for i, (network_id, lat, bikes) in enumerate(points)
        ],
    )


def test_scan_networks(expect):
    first_page = {
        "networks": [
            7,
            {"name": "x"},
            {"id": "", "name": " N ", "ebikes": 1, "scooters": False},
        ]
    }
    expect(
        "scan_networks",
        [
            ("10", 0, "not_object", None, None, None, None),
            ("10", 1, "no_id", None, "x", None, None),
            ("10", 2, "kept", "", " N ", None, False),
            ("2", 0, "duplicate", "", None, None, None),
            ("4", -1, "bad_file", None, None, None, None),
            ("next day", 0, "kept", "", None, None, None),
        ],
        "file_name pos fate id name ebikes scooters",
        network_files=[
            (D2, "2", '{"networks": [{"id": ""}]}'),
            (D2, "10", json.dumps(first_page)),
            (D2, "3", '{"networks": []}'),
            (D2, "4", '{"networks": null}'),
            (D3, "next day", '{"networks": [{"id": ""}]}'),
        ],
    )


def test_dedup_networks(expect):
    expect(
        "dedup_networks",
        [
            (D2, "a", 1, None, 2, True),
            (D2, "", 3, "Same", 2, False),
            (D3, "a", 6, "Next", 1, False),
        ],
        "load_date id record_id name copies conflicting",
        network_records=[
            (2, D2, "a", "Later"),
            (1, D2, "a"),
            (3, D2, "", "Same"),
            (4, D2, "", "Same"),
            (5, D2),
            (6, D3, "a", "Next"),
        ],
    )


def test_row_funnel(expect):
    orphan = {"network_id": "orphan"}
    expect(
        "row_funnel",
        [
            (D2, 5, 2, 1, 2, 1, 1, 2),
            (D3, 1, 0, 0, 0, 1, 0, 0),
            (D4, 0, 0, 0, 0, 0, 0, 0),
        ],
        network_records=[
            (1, D2, "n"),
            (2, D2, "n"),
            (3, D2, "all rejected"),
            (4, D4, None),
        ],
        station_records=records(
            (D2, "s", {"bikes": "n/a"}),
            (D2, "s", {}),
            (D2, "s", {}),
            (D2, "s", orphan),
            (D2, "s", {"network_id": "all rejected", "free": "2147483648"}),
            (D3, "s", {}),
        ),
    )


def test_orphan_networks(expect):
    expect(
        "orphan_networks",
        [("A", 2, 1, 1, 1, D3), ("b", 1, 0, 0, 0, None)],
        networks=[network("a")],
        network_records=[(1, D4, "A"), (2, D3, "A"), (3, D2, "b ")],
        stations=[
            station("a", 1),
            station("A", 1, {"renting": "yes"}, bikes=0, timestamp=""),
            station("A", 2, {"renting": None}),
            station("b", 1),
        ],
    )


def test_gate_by_load(expect):
    expect(
        "gate_by_load",
        [
            (D2, 0, 2, 0, 0, 0, 0, 0, True),
            (D3, 1, 0, 2, 1, 0, 1, 1, False),
            (D4, 1, 0, 2, 1, 0, 1, 0, False),
            (D5, 1, 0, 2, 1, 1, 0, 0, True),
        ],
        stations=[station("n", "old", {"renting": "yes"})],
        network_records=[(1, D3, "n")],
        station_records=records(
            (D2, "new", {"timestamp": "2026-03-01"}),
            (D4, "new", {"timestamp": ""}),
            (D4, "old", {"bikes": "rejected"}),
            (D5, "old", {"extra": '{"renting": 1}'}),
            (D5, "new", {}),
        ),
    )


def test_profile_extra_paths(expect):
    expect(
        "profile_extra_paths",
        [
            ("$.v", "array", 2, 2, 1),
            ("$.v", "null", 1, 1, 1),
            ("$.v[]", "object", 2, 1, 1),
            ("$.v[].k", "float", 1, 1, 1),
            ("$.v[].k", "integer", 1, 1, 1),
            ("$.V", "boolean", 2, 2, 2),
        ],
        stations=[
            station("a", 1, {"v": [{"k": 1}, {"k": 1.0}]}),
            station("a", 2, {"v": [], "V": True}),
            station("b", 1) | {"extra": '{"v": "x", "v": null, "V": false}'},
            station("b", 2, [{"v": 1}]),
        ],
    )


def test_feed_schema_drift(expect):
    expect(
        "feed_schema_drift",
        [
            ("n", D5, "gone", D2, "removed", "string", None),
            ("n", D5, "new", D2, "added", None, "array"),
            ("n", D5, "slots", D2, "retyped", "integer", "float,integer"),
        ],
        station_records=records(
            (
                D2,
                "s",
                {"extra": '{"slots": 1, "gone": "x", "new": null, "same": true}'},
            ),
            (D3, "s", {"network_id": "other", "extra": '{"first load": 1}'}),
            (
                D5,
                "s",
                {"extra": '{"slots": 2, "gone": null, "new": [], "same": false}'},
            ),
            (D5, "s", {"extra": '{"slots": 1e1}', "bikes": "rejected"}),
        ),
    )


def test_extra_parse_losses(expect):
    expect(
        "extra_parse_losses",
        [
            ("a", "slots", 3, 2),
            ("a", "payment", 2, 1),
            ("a", "payment-terminal", 1, 1),
            ("a", "renting", 2, 1),
        ],
        stations=[
            station(
                "a",
                1,
                {
                    "slots": 2**31 - 1,
                    "payment": [],
                    "renting": " TRUE ",
                    "ebikes": None,
                },
            ),
            station("a", 2, {"slots": 2**31, "payment": "key", "renting": "yes"}),
            station(
                "a",
                3,
                {"slots": 7.0, "payment-terminal": 1, "last_updated": 1772322110.5},
            ),
            station("a", 4) | {"extra": '{"slots": "7"'},
        ],
    )


def test_field_coverage_by_country(expect):
    unpopulated_fields = (
        "empty_slots",
        "timestamp",
        "renting",
        "last_updated",
        "slots",
        "ebikes",
        "payment",
    )
    expect(
        "field_coverage_by_country",
        [
            (None, "free_bikes", 4, 3, 2, 75.0),
            (None, "has_ebikes", 4, 1, 1, 25.0),
            *((None, field, 4, 0, 0, 0.0) for field in unpopulated_fields),
        ],
        networks=[{"id": "a"}, {"id": "b"}, network("without stations")],
        stations=[
            station("a", 1, {"has_ebikes": False, "payment": []}, bikes=0),
            station(
                "a", 2, {"renting": "yes", "slots": "7"}, bikes=-1, timestamp="soon"
            ),
            station("b", 1, bikes=5000),
            station("b", 2),
            station("orphan", 1, free=1),
        ],
    )


def test_counter_anomalies(expect):
    int_max = 2**31 - 1
    expect(
        "counter_anomalies",
        [
            ("2", "depot"),
            ("2", "over_capacity"),
            ("3", "negative_bikes"),
            ("3", "negative_docks"),
            ("3", "ebikes_over_bikes"),
        ],
        "station_id rule",
        stations=[
            station("a", 1, {"slots": 999, "ebikes": 999}, bikes=999, free=0),
            station("a", 2, {"slots": int_max}, bikes=1000, free=int_max),
            station("a", 3, {"ebikes": 0}, bikes=-1, free=-1),
            station("a", 4, {"slots": 1, "ebikes": 5}, free=9),
        ],
    )


def test_misplaced_stations(expect):
    points = [
        (None, 20.0),
        (0.0, 0.0),
        (20.0, 10.0),
        (91.0, 20.0),
        (10.9, 20.0),
        (10.899, 20.0),
    ]
    expect(
        "misplaced_stations",
        [
            ("0", "missing", None),
            ("1", "zero", None),
            ("2", "swapped", None),
            ("3", "out_of_range", None),
            ("4", "far", 100_075.43398),
        ],
        "station_id problem distance_m",
        networks=[network("a"), {"id": "no centre"}],
        stations=[
            *(
                station("a", i, latitude=lat, longitude=lon)
                for i, (lat, lon) in enumerate(points)
            ),
            station("no centre", 7, latitude=50.0, longitude=50.0),
            station("orphan", 8),
        ],
    )


def test_feed_freshness(expect):
    timestamps = [
        "2026-03-01",
        "2026-02-28T23:59:59.5",
        "2026-03-02 00:00:10",
        "2026-03-02",
        "soon",
        None,
    ]
    expect(
        "feed_freshness",
        [(D2, "n", 6, 2, 1, 43_200.0, 86_400.5), (D3, "n", 1, 1, 0, None, None)],
        station_records=records(
            *(
                (D2, str(i), {"timestamp": timestamp})
                for i, timestamp in enumerate(timestamps)
            ),
            (D2, "0", {"timestamp": "2000-01-01"}),
            (D3, "0", {}),
        ),
    )


def test_frozen_feeds(expect):
    expect(
        "frozen_feeds",
        [(D3, 1, D2, 1), (D4, 1, D2, 2)],
        "load_date stations fresh_on repeats",
        station_records=records(
            (D2, "s", {"bikes": "1"}),
            (D3, "s", {"free_bikes": "1.0"}),
            (D4, "s", {"bikes": "1"}),
            (D4, "s", {"bikes": "2"}),
            (D5, "s", {"free": "1"}),
            (D9, "s", {"bikes": "1"}),
        ),
    )


def test_network_outages(expect):
    expect(
        "network_outages",
        [("n", at(3), at(6.5), 3.5), ("n", at(6.75), None, 3.25)],
        station_polls=[
            *polls([0], [3], [6.5], [6.75]),
            (9, "other", "s", None, at(10)),
        ],
    )


def test_live_feed_coverage(expect):
    expect(
        "live_feed_coverage",
        [
            ("n", 2, 1, 0, at(2), 50.0),
            ("silent", 1, 0, 0, None, 0.0),
            ("unknown", 0, 0, 1, at(5), None),
        ],
        stations=[station("n", "s"), station("n", "t"), station("silent", "s")],
        station_polls=[*polls([1], [2]), (9, "unknown", "s", None, at(5))],
    )


def test_directory_diff(expect):
    expect(
        "directory_diff",
        [
            ("new", "added", "", None, "New"),
            ("gone", "missing", "", "Gone", None),
            ("b", "changed", "location,name", "B", "B "),
        ],
        networks=[("same", "Same"), ("gone", "Gone"), ("b", "B")],
        network_records=[
            (1, D2, "gone", "Gone"),
            (2, D3, "same", "Same"),
            (3, D3, "same", "Other"),
            (4, D3, "new", "New"),
            (5, D3, "b", "B ", ""),
            (6, D3, None),
        ],
    )


def test_stale_overwrites(expect):
    expect(
        "stale_overwrites",
        [(D2, "n", "s", 0, at(12), at(11))],
        stations=[station("n", "s", timestamp="2026-03-02 12:00:00")],
        station_records=records(
            (D2, "s", {"timestamp": "2026-03-02T12:00:00+01:00"}),
            (D3, "s", {"timestamp": "02/03/2026 11:00:00"}),
            (D4, "s", {"timestamp": "soon"}),
            (D5, "s", {"timestamp": "2000-01-01"}),
        ),
    )


def test_network_growth(expect):
    station_ids_by_load = {D2: "abcd", D4: "abe", D5: "abce"}
    expect(
        "network_growth",
        [
            ("n", D2, 4, None, None, None, None),
            ("n", D4, 3, D2, 1, 2, -25.0),
            ("n", D5, 4, D4, 1, 0, 100 / 3),
        ],
        station_records=records(
            *(
                (day, station_id, {})
                for day, ids in station_ids_by_load.items()
                for station_id in ids
            ),
            (D3, "a", {"bikes": "n/a"}),
        ),
    )


def test_station_identity_chains(expect):
    def make_record_without_id(load_date, name, latitude):
        return load_date, None, {"name": name, "latitude": latitude, "longitude": "1"}

    expect(
        "station_identity_chains",
        [(D2, 3), (D3, 1), (D4, 3), (D5, 3), (D5, 1), (D9, 1)],
        "first_load chain_keys",
        station_records=records(
            make_record_without_id(D2, "Old", "1"),
            make_record_without_id(D3, "Old", "1.001"),
            make_record_without_id(D4, "Renamed", "1"),
            make_record_without_id(D5, " Renamed ", "1.0008"),
            make_record_without_id(D5, "renamed", "1.0001"),
            make_record_without_id(D9, "Four days later", "1.0008"),
        ),
    )


def test_polls_as_of_load(expect):
    expect(
        "polls_as_of_load",
        [
            (0, None, None, None, None),
            (1, D3, "First", 4, 125.0),
            (3, D3, "First", 4, None),
            (4, D5, None, 0, None),
        ],
        "poll_id load_date station_name slots fill_pct",
        station_polls=polls((23.99, 5), (24, 5), (24, 9), (71, None), (72, 5)),
        station_records=records(
            (D3, "s", {"name": " First ", "extra": '{"slots": 4}'}),
            (D5, "s", {"extra": '{"slots": 0}'}),
        ),
    )


def test_daily_station_turnover(expect):
    expect(
        "daily_station_turnover",
        [("n", "s", D2, 2, 4, 0, 6, 10), ("n", "s", D3, 2, 0, 3, 0, 9)],
        station_polls=polls(
            (20, 10), (21, 1000), (22, -1), (23, 6), (23, 50), (26, 9), (29.01, 0)
        ),
    )


def test_network_service_levels(expect):
    expect(
        "network_service_levels",
        [("n", D2, 14_400.0, 7200.0, 3600.0, 3.0), ("n", D3, 3600.0, 0.0, 3600.0, 8.0)],
        station_polls=polls((10, 0, 9), (22, 4, None), (22.5, 1000, 0), (23, 8, 0)),
    )


def test_hourly_status_fill(expect):
    expect(
        "hourly_status_fill",
        [
            (at(1), at(0.5), 3, 7, False),
            *((at(hour), at(2), -1, None, hour > 2) for hour in range(2, 8)),
        ],
        "hour_start reported_at free_bikes empty_slots carried",
        station_polls=polls((0.25, 9, 9), (0.5, 3, 7), (2, -1, None), (4, None, 5)),
    )


def test_heavy_networks(expect):
    network_ids = ["most"] * 195 + ["two percent"] * 4 + ["half a percent"]
    expect(
        "approx_heavy_networks",
        [(D2, "most", 195, 200), (D2, "two percent", 4, 200), (D3, "n", 1, 1)],
        station_polls=[
            *(
                (len(network_id), network_id, "s", None, at(23.99))
                for network_id in network_ids
            ),
            *polls([24]),
        ],
    )
