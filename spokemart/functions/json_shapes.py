"""Schema profiling for JSON documents whose keys are not known in advance.

A document's *shape* is its text with every string value emptied and every number replaced by a type
token: `{"a": 12, "b": [1.5, "x"]}` becomes `{"a": "0", "b": ["0.", ""]}`. Keys, nesting and syntax
errors are preserved. Billions of documents share only a few shapes, so profiling aggregates by
shape before the shuffle and parses only the distinct ones.

Spark's variant type cannot be used here because it rejects documents with duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokemart.functions.columns import ColumnOrName
from spokemart.functions.json_text import from_strict_json, is_json

_ANY_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:(\.)\d++)?+(?:([eE])[+-]?\d++)?+"

# Each match starts where the previous one ended, so quotes stay paired. Group 1 captures the text
# skipped before the next value.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|{_ANY_STRING}\s*+:)*+){_VALID_STRING}'
_NEXT_NUMBER_VALUE = rf'\G((?:[^"\d-]++|{_ANY_STRING})*+){_NUMBER}(?!\s*+:)'


def json_shape(text: ColumnOrName) -> Column:
    """Normalize JSON to its shape by emptying string values and replacing numbers with tokens."""
    without_strings = F.regexp_replace(text, _NEXT_STRING_VALUE, '$1""')
    return F.regexp_replace(without_strings, _NEXT_NUMBER_VALUE, '$1"0$2$3"')


def shape_members(shape: ColumnOrName) -> Column:
    """Return a shape's top-level (field, json_type) pairs; null unless it is a well-formed object.

    For duplicate keys, the last value is used.
    """
    members = F.reverse(F.map_entries(from_strict_json(shape, "map<string, string>")))
    # Wrap in a single-element array so the shape is parsed once rather than once per member.
    unique_members = F.flatten(F.transform(F.array(members), _deduplicate_keys))
    return F.when(is_json(shape), F.transform(unique_members, _field_and_type))


def _deduplicate_keys(members: Column) -> Column:
    def is_first_occurrence(member: Column, index: Column) -> Column:
        return F.array_position(members["key"], member["key"]) == index + 1

    has_unique_keys = F.size(F.array_distinct(members["key"])) == F.size(members)
    return F.when(has_unique_keys, members).otherwise(
        F.filter(members, is_first_occurrence)
    )


def _field_and_type(member: Column) -> Column:
    token = member["value"]
    json_type = (
        F.when(token.isNull(), "null")
        .when(token == "", "string")
        .when(token == "0", "integer")
        .when(token.startswith("0"), "float")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .otherwise("boolean")
    )
    return F.struct(member["key"].alias("field"), json_type.alias("json_type"))
