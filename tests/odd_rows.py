"""Small input tables of edge cases. All data, including the corrupted files, is synthetic."""

import json
from datetime import date, datetime, timedelta

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)


def march_date(day: int) -> date:
    return date(2026, 3, day)


def place(country, city="Aville", latitude=10.0, longitude=20.0) -> str:
    return json.dumps(
        dict(latitude=latitude, longitude=longitude, city=city, country=country)
    )


def extra(**fields) -> str:
    return json.dumps(
        {name.replace("payment_", "payment-"): v for name, v in fields.items()}
    )


NETWORKS = [
    dict(
        id="alpha",
        name=" Alpha ",
        location=place(" XA", " Aville "),
        company='[" One ", "Two"]',
    ),
    dict(
        id="beta",
        name="Beta",
        location=place("XA", latitude="10"),
        company='"One"',
        ebikes=True,
    ),
    dict(
        id="", name="", location=place("", ""), company='["Two", "Two ", null, "", 7]'
    ),
    dict(id="Alpha", location=place("xa"), company="[]", system=" dock "),
    dict(id="blank"),
    dict(
        id="lonely",
        name="Lonely",
        location=place("XC", None),
        company='["Three", "One"]',
    ),
    dict(id="torn", name="Torn", location='{"country": "XE"} x', company='["Four"'),
    dict(
        id="date'line",
        name="Ünï 🚲",
        location=place("a/b=%", 5, 0, 180),
        company='["Three"]',
    ),
    dict(id="leaving", location=place("XZ", latitude=0, longitude=0)),
]

_COMPLETE_EXTRA = extra(
    renting=" TRUE ",
    returning=0,
    last_updated=1772322110.5,
    slots=20,
    ebikes=0,
    has_ebikes=True,
    payment=[" creditcard ", "phone", None, "phone"],
    payment_terminal=False,
    address=" 1 Way ",
    post_code=1234,
    deep={"a": [[1, 2.0], {"b": None}], "c.d": '{"no": "object"}', "c": {"d": -1e-7}},
)
_MISTYPED_EXTRA = extra(
    renting=None,
    returning="yes",
    last_updated="soon",
    slots=7.0,
    ebikes="7",
    has_ebikes=1,
    payment="creditcard",
    payment_terminal="true",
    post_code="007",
)

STATIONS = [
    (
        "alpha",
        "1",
        " First ",
        10.0,
        20.0,
        "2026-02-28T10:00:00+00:00Z",
        5,
        15,
        _COMPLETE_EXTRA,
    ),
    ("alpha", "2", "  ", 10.0, 20.0, "28/02/2026 10:00:00", 0, 0, _MISTYPED_EXTRA),
    (
        "alpha",
        "3",
        "\t",
        10.001,
        20.0,
        "1772322110000",
        999,
        -16,
        extra(slots=2**31, ebikes=1000),
    ),
    ("alpha", "4", None, 10.002, 20.0, "2026-02-28", 1000, 3, "[1]"),
    (
        "alpha",
        "5",
        "Big",
        10.005,
        20.0,
        "-86400",
        INT_MAX,
        INT_MAX,
        extra(slots=INT_MAX),
    ),
    ("alpha", "6", "Swapped", 20.0, 10.0, None, INT_MIN, INT_MIN, '{"renting": "yes"'),
    ("alpha", "7", "Zero", 0.0, -0.0, None, None, 4, "null"),
    ("alpha", "8", "Equator", 0.0, None, None, 1, None, "{}"),
    ("alpha", "9", "Half", 0.25, None, None, 1, 19, ""),
    ("alpha", "", "Beyond", 91.0, 200.0, None, 1, 79, extra(payment=[])),
    ("beta", "1", "First", 10.0, 20.0, None, 0, 30, extra(has_ebikes=False, renting=1)),
    ("beta", "2", "Tiny", -0.04, 0.35, None, 0, None, None),
    ("", "1", "Nameless", 10.0003, 20.0, None, 3, 3, None),
    ("blank", "1", None, None, None, None, None, None, None),
    ("date'line", "east", "East", 0.0, 179.999, None, 0, 9, None),
    ("date'line", "west", "West", 0.0, -179.999, None, 4, 9, None),
    ("date'line", "ｗest", "Wide", 0.0, -179.992, None, 4, 9, None),
    ("date'line", "🚲", "Astral", 0.0, -179.992, None, 4, 9, None),
    ("date'line", "pole", "Pole", 90.0, 0.0, None, 0, 9, None),
    ("date'line", "pole2", "Pole", 89.999, 120.0, None, 2, 9, None),
    ("orphan", "1", "Lost", 0.0, 179.9992, "never", 1, 1, extra(renting="yes")),
    ("stray", "1", "Lost", 5.0, 5.0, "", None, 1, extra(renting={})),
]

_NETWORK_LOADS = [
    (2, dict(id="alpha", name="Alpha II", location=place("XA", "Aville"))),
    (2, dict(id="alpha", name="Second copy")),
    (2, dict(name="No id")),
    (3, dict(id="leaving", location=place("XC"))),
    (4, dict(id="orphan", name="Found", location=place("XN"))),
    (6, dict(name="Only record of its load")),
    (8, NETWORKS[1]),
    (8, {**NETWORKS[5], "href": "/not-in-the-mart"}),
    (8, dict(id="", name=None, location=place("", ""), company=NETWORKS[2]["company"])),
    (8, dict(id="new")),
]


def _record(
    network_id, station_id=None, name=None, latitude=None, longitude=None, **fields
):
    coordinates = dict(latitude=latitude, longitude=longitude)
    return dict(
        network_id=network_id, id=station_id, name=name, **coordinates, **fields
    )


_STATION_LOADS = [
    (2, _record("alpha", "1", "Rejected first", bikes="n/a", free_bikes="3")),
    (
        2,
        _record(
            "alpha",
            "1",
            "First",
            "10",
            "20",
            bikes="0",
            free_bikes="7",
            extra=_COMPLETE_EXTRA,
        ),
    ),
    (
        2,
        _record(
            "alpha", "1", "Copy", bikes="0", free="1", timestamp="2026-03-01 23:45:00"
        ),
    ),
    (
        2,
        _record(
            "alpha", "2", timestamp="2026-02-28T11:00:00+02:00", empty_slots="-2.5"
        ),
    ),
    (
        2,
        _record(
            "alpha", "3", timestamp="1772322110", bikes=" 1e2 ", free="2147483647.4"
        ),
    ),
    (2, _record("alpha", "0", free="2147483647.5")),
    (2, _record("alpha", None, "Old name", "0.0005", "5e-5")),
    (2, _record("alpha", None, "Twin", "0.00050", "0.00005")),
    (2, _record("alpha", None, " Mover ", "1", "2.000")),
    (
        2,
        _record(
            "alpha", None, None, "unknown", "NaN", timestamp="2026-02-30T08:15:00Z"
        ),
    ),
    (2, _record("alpha", None, "Nowhere", "0", "0")),
    (
        3,
        _record(
            "alpha", "1", " First", "10.0", "20", extra=_MISTYPED_EXTRA, timestamp=""
        ),
    ),
    (3, _record("alpha", None, "New name", "0.0005", "0.00005")),
    (3, _record("alpha", None, "Nowhere 2", "0", "0")),
    (
        3,
        _record(
            "lonely",
            "",
            "Its first",
            extra="[]",
            timestamp="2026-03-01T08:15:00+02:00Z",
        ),
    ),
    (
        5,
        _record(
            "alpha",
            "1",
            "First",
            "10",
            "20",
            extra=_COMPLETE_EXTRA,
            timestamp=" 1772668800 ",
        ),
    ),
    (5, _record("alpha", None, "Mover", "1.0005", "2")),
    (5, _record("beta", "1", bikes="")),
    (5, _record("lonely", "", "Its first", extra=extra(slots=0, uid=None))),
    (7, _record("alpha", "1", "First ", "10", "20", extra=extra(slots=20, renting=2))),
    (7, _record("alpha", None, "Too late", "0.0005", "0.00005")),
    (7, _record("alpha", None, "Moved on", "1.0005", "2")),
    (9, _record("beta", "1", bikes="Infinity")),
    (2, _record("frozen", "1", bikes="1")),
    (3, _record("frozen", "1", free="1")),
    (5, _record("frozen", "1", empty_slots="1.0")),
    (5, _record("frozen", "1", free="2")),
    (7, _record("frozen", "1", free="1")),
    (9, _record("frozen", "1", bikes="1")),
]

_DIRECTORY_PAGE = {
    "networks": [
        dict(
            id="alpha",
            name="From file",
            company="Bare",
            license={"a": [1.5, "é"]},
            ebikes="no",
        ),
        None,
        '{"id": "a string, not a record"}',
        dict(id=None, name="No id"),
        dict(id=7, location=None, instances="[1]", unknown=1, scooters=True),
        dict(id="alpha", name="Second copy"),
        dict(id=""),
    ]
}

_STATION_FEED = {
    "stations": [
        dict(id=1, name=12, bikes="n/a"),
        dict(
            id=1, name=" Kept ", free_bikes=7.0, empty_slots="4", network_id="ignored"
        ),
        17,
        dict(id="1", name="Copy"),
        dict(
            name="Hashed",
            latitude=1,
            longitude=0.00005,
            bikes=0,
            free_bikes=7,
            extra=None,
        ),
        dict(id=2, timestamp=1772322110.25, extra="text"),
        dict(id="1.5E9", extra=dict(extra="inner", renting=True, list=[1, {"x": 2.5}])),
        None,
    ]
}

_NETWORK_FILES = [
    (
        9,
        "networks_2.json",
        json.dumps({"networks": [dict(id="alpha", name="Later page")]}),
    ),
    (9, "networks_10.json", json.dumps(_DIRECTORY_PAGE, indent=1)),
    (9, "networks_3.json", '{"networks": []}'),
    (10, "networks_1.json", json.dumps({"networks": [dict(id="never loaded")]})),
    (10, "networks_2.json", ""),
    (10, "networks_3.json", '{"networks": null}'),
    (11, "page.txt", json.dumps({"networks": [dict(id="orphan")]})),
    (12, "networks_1.json", json.dumps({"networks": [dict(id="late")]})),
]

_STATION_FILES = [
    (9, "stations_alpha.json", json.dumps(_STATION_FEED)),
    (9, "alpha.json", json.dumps({"stations": [dict(id=2, name="Sorts first")]})),
    (9, "stations_stations_a+b %20é.json", json.dumps(_STATION_FEED)),
    (9, "_hidden.json", ' {"stations": [{}]}\n'),
    (9, "stations_urn:city.json", json.dumps({"stations": [dict(id=1)]})),
    (9, "stations_.json", json.dumps({"stations": [dict(id="")]})),
    (9, "stations_zero.json", ""),
    (9, "stations_torn.json", '{"stations": [{"id": 1}, {"id'),
    (9, "stations_junk.json", '{"stations": [{"id": 1}]}retry'),
    (9, "stations_twice.json", '{"stations": [{"id": 1}]}{"stations": []}'),
    (9, "stations_html.json", "<html></html>"),
    (9, "stations_array.json", '[{"stations": [{"id": 1}]}]'),
    (9, "stations_text.json", '{"stations": "[{}]"}'),
    (9, "stations_null.json", '{"stations": null}'),
    (9, "stations_none.json", "{}"),
    (9, "stations_upper.JSON", json.dumps(_STATION_FEED)),
    (
        10,
        "stations_alpha.json",
        json.dumps({"stations": [dict(id=1, timestamp="2020-01-01")]}),
    ),
    (11, "stations_beta.json", '{"stations": []}'),
    (12, "stations_alpha.json.tmp", json.dumps(_STATION_FEED)),
    (13, "stations_orphan.json", json.dumps({"stations": [dict(id=1)]})),
]


def _make_polls() -> list[tuple]:
    start = datetime(2026, 3, 2)
    microsecond = timedelta(microseconds=1)

    def at_hour(hours: float) -> datetime:
        return start + timedelta(hours=hours)

    bike_counts = [
        0,
        0,
        5,
        None,
        4,
        -1,
        0,
        6,
        7,
        900,
        7,
        0,
        1000,
        0,
        0,
        3,
        INT_MAX,
        INT_MIN,
        0,
        0,
    ]
    reports = [
        ("alpha", "1", at_hour(14 + 1.5 * i), n, i % 3)
        for i, n in enumerate(bike_counts)
    ]
    reports += [
        ("alpha", "1", at_hour(h), 0, None) for h in (-0.75, 0.25, 72, 96, 120, 144.5)
    ]
    reports += [
        ("alpha", "1", at_hour(0.25) + microsecond, 2, 0),
        ("alpha", "1", at_hour(14), 9, 9),
        ("alpha", "1", at_hour(18.5), 1, 1),
        ("alpha", "1", None, None, 1),
        ("alpha", "1", datetime(2000, 1, 1), 0, 1),
        ("alpha", "1", datetime(1969, 12, 31, 23, 59, 59, 500000), 1, 1),
        ("alpha", "1", at_hour(14 + 24 * 1024), 1, 1),
        ("beta", "1", at_hour(22), 1, INT_MAX),
        ("beta", "1", at_hour(25), 3, 0),
        ("beta", "1", at_hour(28) + microsecond, 9, 0),
        ("beta", "1", at_hour(28.5), 1000, 0),
        ("blank", "1", at_hour(1), None, None),
        ("lonely", "", at_hour(80), 4, -1),
        ("unknown", "1", at_hour(1), 1, 1),
        ("unknown", "silent", None, 1, 1),
    ]
    hour, polls = timedelta(hours=1), []
    delays = [hour, hour + microsecond, timedelta(seconds=-5), timedelta(days=2)]
    for i, (network_id, station_id, reported_at, bikes, docks) in enumerate(reports):
        received_at = max(reported_at or start, start) + delays[i % 4]
        polls.append(
            (
                i,
                network_id,
                station_id,
                reported_at,
                received_at,
                bikes,
                docks,
                None,
                True,
            )
        )
    return polls[::-1] + polls[::3] + polls[-1:]


def _records(loads: list[tuple[int, dict]]) -> list[dict]:
    """Assign record IDs in input order and return the rows in reverse order."""
    rows = [
        dict(record_id=i, load_date=march_date(day), **row)
        for i, (day, row) in enumerate(loads)
    ]
    return rows[::-1]


TABLES = {
    "networks": NETWORKS,
    "stations": STATIONS,
    "network_records": _records(_NETWORK_LOADS),
    "station_records": _records(_STATION_LOADS),
    "network_files": [
        (march_date(day), name, body) for day, name, body in _NETWORK_FILES
    ],
    "station_files": [
        (march_date(day), name, body) for day, name, body in _STATION_FILES
    ],
    "station_polls": _make_polls(),
}
