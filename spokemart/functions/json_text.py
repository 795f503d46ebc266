"""Strict JSON parsing.

By default, Spark's parser accepts single quotes, `NaN` and trailing content. Feeds that send those
are malformed, so these functions disable the lenient options and wrap the text in an outer object,
whose last member is only reached if the text ends where it should.

Spark also converts fractional numbers to doubles when reading them as strings, which turns `0.0005`
into `5.0E-4` and loses precision on long values. Such numbers are encoded as sentinel-prefixed
strings before parsing and restored afterwards.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from spokemart.functions.columns import ColumnOrName, as_column, remembered

# Spark populates this field on any syntax or type error.
_CORRUPT_RECORD_COLUMN = "_flawed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_QUOTE_BEFORE_BRACE = r'"(?=\{|\\u007[bB])'

# These two code points are Unicode noncharacters, reserved for internal use.
_SENTINEL = "\ufdd0\ufdef"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?\d[\d.eE+-]*+"
# Integers, and decimals whose text is unchanged by a round trip through a double.
_STABLE_NUMBER = (
    r"-?(?:\d++|(?:[1-9]\d{0,6}|0(?!\.000))\.(?:0|\d{0,7}[1-9]))(?![\d.eE])"
)
_UNSTABLE_NUMBER = rf"[:,\[]\s*+(?=[-\d])(?!{_STABLE_NUMBER})"


@remembered
def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse JSON as `data_type`, returning null for malformed input and for each mistyped field.

    For duplicate keys, the last value is used. Numbers read as strings keep their original format.
    """

    def is_complete(envelope: Column) -> Column:
        return envelope["complete"] & (F.size(envelope["value"]) == 1)

    def is_error_free(envelope: Column) -> Column:
        return is_complete(envelope) & envelope[_CORRUPT_RECORD_COLUMN].isNull()

    schema = DataType.fromDDL(data_type)
    envelope_ddl = f"value array<{data_type}>, complete boolean"
    # Testing one field with `when` and selecting another would parse the text twice.
    raw_parsed = F.array(
        _parse_wrapped_json(
            _wrap_in_brackets(text), f"{envelope_ddl}, {_CORRUPT_RECORD_COLUMN} string"
        )
    )
    fast_path_value = F.get(F.filter(raw_parsed, is_error_free), 0)["value"][0]

    protected = F.array(
        _parse_wrapped_json(
            _wrap_in_brackets(_protect_json(text, schema)), envelope_ddl
        )
    )
    restored = F.transform(
        F.filter(protected, is_complete), lambda x: _restore_json(x["value"][0], schema)
    )
    # Spark recovers from a syntax error inside a field that it reads, but not in one that it skips.
    is_parseable = _parse_wrapped_json(text, "complete boolean")["complete"]
    return F.coalesce(
        F.when(~as_column(text).rlike(_UNSTABLE_NUMBER), fast_path_value),
        F.when(is_parseable, F.get(restored, 0)),
    )


@remembered
def parse_valid_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse JSON that is known to be well-formed, as a cheaper alternative to `parse_json`."""
    schema = DataType.fromDDL(data_type)
    parsed = F.array(from_strict_json(_protect_json(text, schema), data_type))
    return F.transform(parsed, lambda value: _restore_json(value, schema))[0]


def from_strict_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse well-formed JSON with strict `from_json` options. Number formatting may change."""
    return F.from_json(text, data_type, _STRICT_JSON_OPTIONS)


def member_text(text: ColumnOrName, name: str) -> Column:
    """Extract a JSON object member of any type as a string; null if it is absent or JSON null."""
    return parse_json(text, f"struct<`{name}`: string>")[name]


@remembered
def is_json(text: ColumnOrName) -> Column:
    """Check that the text is exactly one UTF-8 JSON value, allowing surrounding whitespace.

    Only a single value parses both as an object member and as the sole element of an array.
    """
    parses_as_member = _parse_wrapped_json(text, "complete boolean")["complete"]
    parses_as_element = F.json_array_length(_wrap_in_brackets(text)) == 1
    return F.coalesce(
        F.is_valid_utf8(text) & parses_as_member & parses_as_element, F.lit(False)
    )


def array_member(text: ColumnOrName, name: str) -> Column:
    """Extract an array from a well-formed JSON object as strings; null if there is none."""
    return parse_valid_json(text, f"`{name}` array<string>")[name]


@remembered
def only_objects(elements: ColumnOrName, text: ColumnOrName, name: str) -> Column:
    """Replace non-object elements in the result of `array_member(text, name)` with null.

    Elements lose their quotes when read as strings, so a string that begins with a brace could be
    mistaken for an object. The rare documents with such strings are reparsed with them padded.
    """
    elements = as_column(elements)
    text = as_column(text)
    padded_text = F.regexp_replace(text, _QUOTE_BEFORE_BRACE, '" ')
    padded_elements = from_strict_json(padded_text, f"`{name}` array<string>")[name]
    type_probes = F.when(text.rlike(_QUOTE_BEFORE_BRACE), padded_elements).otherwise(
        elements
    )
    return F.zip_with(
        elements,
        type_probes,
        lambda element, probe: F.when(probe.startswith("{"), element),
    )


@remembered
def quoted_if_string(value: ColumnOrName, text: ColumnOrName, name: str) -> Column:
    """Serialize `value`, read from field `name` of `text`, back to JSON, quoting it if a string.

    Padding the strings under that key reveals the original type, since no other JSON value can
    begin with a space.
    """
    value, text = as_column(value), as_column(text)
    string_start_pattern = rf'"{name}"\s*+:\s*+"'
    padded = from_strict_json(
        F.regexp_replace(text, string_start_pattern, "$0 "), f"`{name}` string"
    )[name]
    quoted = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
    return F.when(
        text.rlike(string_start_pattern) & padded.startswith(" "), quoted
    ).otherwise(value)


def _protect_json(text: ColumnOrName, schema: DataType) -> Column:
    """Encode unstable numbers as sentinel strings and insert a null before each non-string field.

    Spark skips mistyped values, so without the null it would keep an earlier value of the same key.
    Valid JSON remains valid.
    """
    fields = schema.fields if isinstance(schema, StructType) else []
    non_string_keys = [
        re.escape(field.name) for field in fields if field.dataType != StringType()
    ]
    double_keys = [
        re.escape(field.name) for field in fields if field.dataType == DoubleType()
    ]
    skip_patterns = [rf'"{name}"\s*+:\s*+{_NUMBER}' for name in double_keys]
    skip_patterns += [r'[^"\d-]++', _STRING, _STABLE_NUMBER]
    encoded = F.regexp_replace(
        text, rf"\G((?:{'|'.join(skip_patterns)})*+)({_NUMBER})", f'$1"{_SENTINEL}$2"'
    )
    text = F.when(as_column(text).rlike(_UNSTABLE_NUMBER), encoded).otherwise(
        as_column(text)
    )
    if not non_string_keys:
        return text
    return F.regexp_replace(
        text, rf'([{{,])\s*+("(?:{"|".join(non_string_keys)})")\s*+:', "$1$2:null,$2:"
    )


def _restore_json(value: Column, schema: DataType) -> Column:
    """Recursively undo the `_protect_json` encoding in all strings of a parsed value."""
    if isinstance(schema, StructType):
        fields = [
            _restore_json(value[x.name], x.dataType).alias(x.name)
            for x in schema.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(schema, ArrayType):
        return F.transform(
            value, lambda element: _restore_json(element, schema.elementType)
        )
    if schema != StringType():
        return value
    encoding_pattern = (
        rf'^{_SENTINEL}|"{_SENTINEL}([^"]*+)"|(?<=[{{,])("[\w-]++":)null,(?=\2)'
    )
    is_encoded = value.contains(_SENTINEL) | value.contains(":null,")
    return F.when(
        is_encoded, F.regexp_replace(value, encoding_pattern, "$1")
    ).otherwise(value)


def _wrap_in_brackets(text: ColumnOrName) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def _parse_wrapped_json(text: ColumnOrName, envelope_ddl: str) -> Column:
    envelope = F.concat(F.lit('{"value":'), text, F.lit(',"complete":true}'))
    return from_strict_json(envelope, envelope_ddl)
