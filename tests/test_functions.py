"""Tests for column functions, with ANSI mode enabled and disabled."""

import hashlib
import json
import math
import random
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokemart.functions import geo, json_shapes, json_text, keys, numbers, text, times
from spokemart.schemas import to_struct_type
from tests.support import create_df, rows_of


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, configure, request):
    """Return a function that evaluates an expression over column `v` for each input."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression, inputs, data_type="string"):
        # Shuffle so Spark runs generated code instead of evaluating the rows at planning time.
        df = create_df(
            spark, {"i": "int", "v": data_type}, enumerate(inputs)
        ).repartition(1)
        return [
            v for _, v in sorted(rows_of(df.select("i", expression.alias("result"))))
        ]

    return evaluate_expression


def check(evaluate, expression, expected, data_type="string"):
    assert dict(zip(expected, evaluate(expression, expected, data_type))) == expected


def test_parses_boolean_flags(evaluate):
    expected = dict.fromkeys(["1", "true", "TRUE", " 1 "], True)
    expected |= dict.fromkeys(["0", "false", "False"], False)
    expected |= dict.fromkeys(
        ["yes", "t", "1.0", "", "\ttrue", "true\n", "garbage", None]
    )
    check(evaluate, text.flag("v"), expected)


def test_parses_timestamps(evaluate):
    expected = {
        "2026-03-01 13:30:36.736960+00:00": datetime(2026, 3, 1, 13, 30, 36, 736960),
        "2026-03-01T15:54:20+02:00": datetime(2026, 3, 1, 13, 54, 20),
        "2026-03-01T23:54:20-00:30": datetime(2026, 3, 2, 0, 24, 20),
        "2026-03-01T15:54:20+0200": datetime(2026, 3, 1, 13, 54, 20),
        " 2026-03-01T09:28:33.390631+00:00Z ": datetime(2026, 3, 1, 9, 28, 33, 390631),
        "2026-03-01T09:28:33.9999999Z": datetime(2026, 3, 1, 9, 28, 33, 999999),
        "2026-03-01 09:28:33": datetime(2026, 3, 1, 9, 28, 33),
        "2026-03-01 09:28:33 UTC": datetime(2026, 3, 1, 9, 28, 33),
        "2026-03-01 09:28:33 Europe/Paris": datetime(2026, 3, 1, 8, 28, 33),
        "2026-03-01T09:28": datetime(2026, 3, 1, 9, 28),
        "2026-03-01": datetime(2026, 3, 1),
        "0001-01-01T00:00:00Z": datetime(1, 1, 1),
        "15/04/2025 10:00:00": datetime(2025, 4, 15, 10),
        "1772323200": datetime(2026, 3, 1),
        "1772323200001": datetime(2026, 3, 1, 0, 0, 0, 1000),
        "1772323200.1234569": datetime(2026, 3, 1, 0, 0, 0, 123456),
        "1.7723232005E9": datetime(2026, 3, 1, 0, 0, 0, 500000),
        "86400": datetime(1970, 1, 2),
        "-1": datetime(1969, 12, 31, 23, 59, 59),
        "000000000001": datetime(1970, 1, 1, 0, 0, 1),
        "99999999999": datetime(5138, 11, 16, 9, 46, 39),
        "100000000000": datetime(1973, 3, 3, 9, 46, 40),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999000),
    }
    invalid = [
        "",
        "not a date",
        "13:30",
        "NaN",
        "1e999",
        "1e-9999999",
        "1772323200\n",
        None,
    ]
    invalid += ["2026-02-30T08:15:00Z", "2026-03-01T24:00:00", "31/13/2026 08:15:00"]
    invalid += [
        "1/4/2025 10:00:00",
        "2026-03-01T08:15:00+02:00Z",
        "2026-03-01 08:15:00 Mars",
    ]
    invalid += ["0000-12-31", "0001-01-01T00:00:00+01:00", "9999-12-31T23:00:00-05:00"]
    invalid += ["9" * 40, "253402300800000", "-62135596801", "1772323200000000"]
    expected_micros = {
        value: round((timestamp - datetime(1970, 1, 1)) // datetime.resolution)
        for value, timestamp in expected.items()
    }
    check(
        evaluate,
        F.unix_micros(times.instant("v")),
        expected_micros | dict.fromkeys(invalid),
    )


def test_parses_coordinates(evaluate):
    expected = {"1": 1.0, " -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "5e-05": 5e-05}
    invalid = [
        "",
        "unknown",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "-1e999",
        "1,5",
        None,
    ]
    check(evaluate, numbers.finite_number("v"), expected | dict.fromkeys(invalid))
    assert repr(evaluate(numbers.finite_number("v"), ["-0.0", "0"])) == "[-0.0, 0.0]"


def test_parses_counters(evaluate):
    expected = {
        "0": 0,
        "7.0": 7,
        "2.5": 3,
        "-2.5": -3,
        "1e2": 100,
        "-2147483648": -(2**31),
    }
    expected |= {"2147483647.4": 2**31 - 1, "0.49999999999999994": 0}
    expected |= dict.fromkeys(
        ["2147483647.5", "99999999999", "1e300", "5+", "n/a", "", None]
    )
    check(evaluate, numbers.counter("v"), expected)


def test_floor_div_is_exact_beyond_double_precision(evaluate):
    inputs = [0, 6, 7, -1, -7, -8, 7 * 2**55 - 1]
    assert evaluate(numbers.floor_div(F.col("v"), 7), inputs, "bigint") == [
        n // 7 for n in inputs
    ]


def test_rounds_half_to_even_without_negative_zero(evaluate):
    results = evaluate(
        numbers.round_half_even("v", 1), [0.25, 0.75, -0.25, -0.04], "double"
    )
    assert list(map(repr, results)) == ["0.2", "0.8", "-0.2", "0.0"]


def test_station_key_hashes_coordinates_using_python_float_format(evaluate):
    rng = random.Random(1)
    inputs = [
        None,
        0.0,
        -0.0,
        1.0,
        0.001,
        0.0005,
        0.0001,
        5e-05,
        -3.2e-05,
        1e-100,
        1e7,
        1e15,
        1e16,
    ]
    inputs += [round(rng.uniform(-180, 180), rng.randrange(16)) for _ in range(2000)]
    inputs += [rng.uniform(-1, 1) * 10 ** rng.randrange(-12, 14) for _ in range(2000)]
    expected = [hashlib.md5(f"net| Ä |{v}|None".encode()).hexdigest() for v in inputs]
    key = keys.station_key(
        F.lit("net"), F.lit(None), F.lit(" Ä "), "v", F.lit(None).cast("double")
    )
    assert evaluate(key, inputs, "double") == expected


def test_station_key_uses_source_id_when_present(evaluate):
    key = keys.station_key(F.lit("net"), "v", F.lit("A"), F.lit(1.0), F.lit(2.0))
    check(evaluate, key, {"dock_42": "dock_42", "0": "0", "": ""})


def test_extracts_network_id_from_file_name(evaluate):
    expected = {
        "stations_a.json": "a",
        "a.json.json": "a.json",
        "stations_stations_a+b.json": "stations_a+b",
        "x-stations_a.json": "x-stations_a",
        "stations_.json": "",
        "stations_a.json.tmp": None,
        "stations_a.JSON": None,
    }
    check(evaluate, keys.network_id_from_file_name("v"), expected)


def test_distance_handles_antimeridian_and_antipodal_points(evaluate):
    metres_per_degree = geo.EARTH_RADIUS_M * math.pi / 180
    equator_distance = geo.distance_m((F.lit(0.0), F.lit(179.5)), (F.lit(0.0), "v"))
    distances = evaluate(equator_distance, [-179.5, -0.5, 179.5], "double")
    assert distances == pytest.approx([metres_per_degree, 180 * metres_per_degree, 0])


def test_json_must_be_exactly_one_value(evaluate):
    # The malformed documents are synthetic test data.
    malformed = [
        "",
        " ",
        "{",
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]',
        "{}{}",
        "{},{}",
        None,
    ]
    malformed += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": [1,]}',
        '{"a": "\t"}',
        '{"a": 01}',
        "\ufeff{}",
    ]
    malformed += ['{},"b":1', '1,"complete":true}']
    expected = dict.fromkeys([' {"a": [1, {}]}\n', "[]", "null", '"x"', "1"], True)
    check(evaluate, json_text.is_json("v"), expected | dict.fromkeys(malformed, False))


def test_json_type_mismatch_does_not_affect_other_fields(evaluate):
    expected = {
        '{"n": 7, "s": 7}': {"n": 7, "s": "7"},
        '{"n": "7", "s": "x"}': {"n": None, "s": "x"},
        '{"n": 7.0, "s": true}': {"n": None, "s": "true"},
        '{"n": {"s": "inner"}, "s": [1]}': {"n": None, "s": "[1]"},
        '{"n": 2147483648, "S": "x"}': {"n": None, "s": None},
        '{"n": 5, "n": "x", "s": 12345678.5}': {"n": None, "s": "12345678.5"},
        '{"n": "x", "n": 5, "s": 0.0005}': {"n": 5, "s": "0.0005"},
        '{"s": {"n": 1.50, "a": null, "n": 2}}': {
            "n": None,
            "s": '{"n":1.50,"a":null,"n":2}',
        },
        '{"n": [x], "s": "after"}': None,
        '{"s": [NaN], "n": 1}': None,
        '{"n": 7}}': None,
        '{"n": 7} x': None,
        '{"n": 7}, "s": 1': None,
        '{"n": 7}, {"n": 8}': None,
        '[{"n": 7}]': None,
    }
    check(evaluate, json_text.parse_json("v", "struct<n: int, s: string>"), expected)


class _FloatLiteral(str):
    """The original text of a JSON number with a fraction or an exponent."""


def _reference_parse(document):
    def reject_constant(constant):
        raise ValueError(constant)

    def serialize(value, nested=False):
        if isinstance(value, list):
            return f"[{','.join(serialize(item, True) for item in value)}]"
        if isinstance(value, dict):
            members = (
                f"{json.dumps(key)}:{serialize(item, True)}"
                for key, item in value.items()
            )
            return f"{{{','.join(members)}}}"
        keep_raw = (
            isinstance(value, _FloatLiteral)
            or not nested
            and isinstance(value, str | None)
        )
        return value if keep_raw else json.dumps(value)

    try:
        members = json.loads(
            document, parse_float=_FloatLiteral, parse_constant=reject_constant
        )
        n, d, b, s, items = map(members.get, "ndbsl")
    except (ValueError, AttributeError):
        return None
    return {
        "n": n if type(n) is int and -(2**31) <= n < 2**31 else None,
        "d": float(d) if type(d) in (int, _FloatLiteral) else None,
        "b": b if isinstance(b, bool) else None,
        "s": serialize(s),
        "l": list(map(serialize, items)) if isinstance(items, list) else None,
    }


def test_parse_json_matches_python_parser_on_random_and_corrupted_input(evaluate):
    rng = random.Random(3)
    values = "7 -3 2147483648 7.0 0.25 1.50 0.0005 12345678.5 5e-05 0.12345678901234567".split()
    values += ["true", "null"]
    values += [
        '"7"',
        '"a 1.50"',
        r'"\"n\": 1e9,\\"',
        '["x", 1.50, null, [2]]',
        '{"n": 1e3}',
        "[]",
    ]

    def generate_document():
        members = (f'"{rng.choice("ndbslx")}": {rng.choice(values)}' for _ in range(5))
        valid = "{" + ", ".join(members) + "}"
        offset = rng.randrange(len(valid))
        mutation = rng.choice(["", *'x"[]{},:0.', "NaN"])
        # Deliberately corrupt about half of the documents.
        return rng.choice(
            [valid, valid[:offset] + mutation + valid[offset + rng.randrange(2) :]]
        )

    documents = [generate_document() for _ in range(10_000)]
    fields = {
        "n": "int",
        "d": "double",
        "b": "boolean",
        "s": "string",
        "l": "array<string>",
    }
    parsed = evaluate(json_text.parse_json("v", to_struct_type(fields)), documents)
    assert [
        pair for pair in zip(documents, parsed) if _reference_parse(pair[0]) != pair[1]
    ] == []


def test_json_field_of_any_type_is_stored_as_json(evaluate):
    values = [
        "text",
        "",
        " padded",
        '{"a": 1}',
        "[1]",
        "7",
        7,
        True,
        [],
        {"field": "inner"},
        None,
    ]
    record = F.col("v")
    field_json = json_text.quoted_if_string(
        json_text.member_text(record, "field"), record, "field"
    )
    results = evaluate(field_json, [json.dumps({"field": value}) for value in values])
    assert [json.loads(result or "null") for result in results] == values


_TRICKY_TEXT = st.text(alphabet='"\\:,{}[] 01e.-aé🚲\n', max_size=6)
_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | _TRICKY_TEXT,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(_TRICKY_TEXT, inner, max_size=3),
    max_leaves=6,
)
_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "float",
    str: "string",
    list: "array",
    dict: "object",
}


def _member_types(evaluate, json_strings):
    results = evaluate(
        json_shapes.shape_members(json_shapes.json_shape("v")), json_strings
    )
    return [
        members and sorted(tuple(m.values()) for m in members) for members in results
    ]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(_TRICKY_TEXT, _JSON_VALUES, max_size=5),
        min_size=30,
        max_size=30,
    )
)
def test_json_shape_preserves_keys_and_types(evaluate, documents):
    json_strings = [
        json.dumps(document, indent=i % 2 or None, ensure_ascii=i < 9)
        for i, document in enumerate(documents)
    ]
    expected = [
        sorted((key, _TYPE_NAMES[type(v)]) for key, v in d.items()) for d in documents
    ]
    assert _member_types(evaluate, json_strings) == expected


def test_json_shape_handles_duplicate_keys_and_large_or_malformed_input(evaluate):
    large_json = json.dumps({"a": 'say "1"\n' * 100_000, "b": list(range(100_000))})
    # The malformed documents are synthetic test data.
    json_strings = [
        '{"a": 1, "a": "x"}',
        large_json,
        "{1: 2}",
        '{"a": 01}',
        '{"a": "\\q"}',
        "[1]",
    ]
    expected = [
        [("a", "string")],
        [("a", "string"), ("b", "array")],
        None,
        None,
        None,
        None,
    ]
    assert _member_types(evaluate, json_strings) == expected
