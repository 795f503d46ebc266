"""Classify snapshot files and explode them into records with their array positions.

Files are parsed in two steps, the envelope and then each record, so that a malformed element does
not affect the others. Array positions are kept because deduplication keeps the first record per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.functions import json_text
from spokemart.functions.columns import zero_if_null
from spokemart.functions.keys import network_id_from_file_name
from spokemart.operators.joins import lookup_join
from spokemart.plans.ingest.records import COUNTER_ALIASES, conform_stations
from spokemart.schemas import JSON_COLUMNS, NETWORKS, RAW_STATION, Schema, to_ddl
from spokemart.storage.scratch import materialize

FILE_KEY = ("snapshot_date", "file_name")
FILE_ORDER = ("file_name", "pos")
DAMAGED_STATUSES = ("corrupt", "wrong_shape")


def parse_envelopes(
    files: DataFrame, member: str, json_names_only: bool = True
) -> DataFrame:
    """Parse and classify files of the form `{member: [record, ...]}`.

    `status` is `ignored` (not named `*.json`), `corrupt` (not exactly one JSON value),
    `wrong_shape` (unexpected JSON structure), `empty` (the array is empty, null or absent) or `ok`.
    `records` holds each element's JSON text, or null if the element is not an object.
    """
    readable = F.col("readable")
    elements = F.col("elements")
    should_parse = (
        F.col("file_name").endswith(".json") if json_names_only else F.lit(True)
    )
    is_object = F.col("body").rlike(r"^\s*+\{")
    is_member_missing = json_text.member_text("body", member).isNull()
    status = (
        F.when(~should_parse, "ignored")
        .when(~readable, "corrupt")
        .when(F.array_size(elements) > 0, "ok")
        .when(elements.isNotNull() | (is_object & is_member_missing), "empty")
        .otherwise("wrong_shape")
    )
    records = json_text.only_objects("elements", "body", member)
    return (
        files.withColumn("readable", should_parse & json_text.is_json("body"))
        .withColumn(
            "elements", F.when(readable, json_text.array_member("body", member))
        )
        .select(*FILE_KEY, status.alias("status"), records.alias("records"))
    )


def triage_station_files(files: DataFrame) -> DataFrame:
    """Return each file's network, status, and counts of object and non-object elements."""
    element_count = zero_if_null(F.array_size("records")).cast("bigint")
    object_count = zero_if_null(F.array_size(F.array_compact("records"))).cast("bigint")
    return parse_envelopes(files, "stations").select(
        *FILE_KEY,
        network_id_from_file_name("file_name").alias("network_id"),
        "status",
        object_count.alias("records"),
        (element_count - object_count).alias("bad_elements"),
    )


def explode_stations(files: DataFrame) -> DataFrame:
    """Return one conformed row per array element, or one with `pos` -1 for a file with none.

    `fate` is `accepted`, `rejected` or `not_object` for an element, and the file's status for a
    file-level row. `network_id` always comes from the file name, never from the record.
    """
    outcome = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.isnull("record"), "not_object")
        .when(F.col("accepted"), "accepted")
        .otherwise("rejected")
    )
    envelopes = parse_envelopes(files, "stations")
    raw = _explode_elements(
        envelopes.withColumn("network_id", network_id_from_file_name("file_name")),
        RAW_STATION,
    )
    return (
        conform_stations(raw)
        .withColumn("fate", outcome)
        .drop("status", "record", "accepted")
    )


def list_station_records(files: DataFrame) -> DataFrame:
    """Return every record in the readable files. Counters are null for rejected records."""
    is_accepted = F.col("fate") == "accepted"
    records = explode_stations(files).filter(F.col("fate").isin("accepted", "rejected"))
    return records.select(
        *FILE_KEY,
        "pos",
        "network_id",
        "id",
        "name",
        "latitude",
        "longitude",
        "timestamp",
        *[F.when(is_accepted, F.col(name)).alias(name) for name in COUNTER_ALIASES],
        is_accepted.alias("accepted"),
        "extra",
    )


def explode_networks(files: DataFrame) -> DataFrame:
    """Return one row per array element, or one with `pos` -1 for a file with none.

    `fate` is `accepted`, `no_id` or `not_object` for an element. For a file-level row it is `empty`
    if the array is empty and `bad_file` otherwise: unlike in a station feed, the array is required.
    """
    outcome = (
        F.when(~F.col("has_array"), "bad_file")
        .when(F.col("pos") < 0, "empty")
        .when(F.isnull("record"), "not_object")
        .when(F.isnull("id"), "no_id")
        .otherwise("accepted")
    )
    envelopes = parse_envelopes(files, "networks", json_names_only=False)
    elements = _explode_elements(
        envelopes.withColumn("has_array", F.isnotnull("records")), NETWORKS
    )
    return elements.select(*FILE_KEY, "pos", outcome.alias("fate"), *NETWORKS)


def list_directory_records(files: DataFrame) -> DataFrame:
    """Return directory elements and bad files, labeling accepted records `kept` or `duplicate`."""
    output_columns = (
        *FILE_KEY,
        "pos",
        "fate",
        "id",
        "name",
        "system",
        "ebikes",
        "scooters",
    )
    outcome = F.col("fate")
    position = F.struct(*FILE_ORDER)
    keys = ["id", "snapshot_date"]
    records = materialize(
        explode_networks(files).filter(outcome != "empty").select(*output_columns)
    )
    first_positions = (
        records.filter(outcome == "accepted")
        .groupBy(*keys)
        .agg(F.min(position).alias("first_place"))
    )
    dedup_outcome = (
        F.when(outcome != "accepted", outcome)
        .when(position == F.col("first_place"), "kept")
        .otherwise("duplicate")
    )
    return (
        lookup_join(records, first_positions, keys, "left")
        .withColumn("fate", dedup_outcome)
        .select(*output_columns)
    )


def _explode_elements(envelopes: DataFrame, schema: Schema) -> DataFrame:
    """Return one row per element with its `pos`, raw `record` text and parsed fields.

    Most of the work is per record, so records are rebalanced before parsing. This spreads a large
    network's file across tasks and keeps thousands of small inputs from producing small output files.
    """
    # Spark does not push filters below an outer generator, so a filter cannot cause a second parse.
    fields = F.inline_outer(
        F.array(json_text.parse_valid_json("record", to_ddl(schema)))
    )
    parsed = (
        envelopes.select("*", F.posexplode_outer("records").alias("pos", "record"))
        .drop("records")
        .fillna({"pos": -1})
        .hint("rebalance")
        .select("*", fields)
    )
    json_columns = [name for name in schema if name in JSON_COLUMNS]
    return parsed.withColumns(
        {
            name: json_text.quoted_if_string(name, "record", name)
            for name in json_columns
        }
    )
