"""Explicit schemas for every table and JSON document. Schema inference is never used."""

from __future__ import annotations

Schema = dict[str, str]
"""Ordered mapping of column names to Spark SQL types."""

STATION_KEY = ("network_id", "station_id")

# Base table columns that hold JSON strings.
JSON_COLUMNS = ("location", "company", "license", "instances", "extra")

NETWORKS: Schema = {
    "id": "string",
    "name": "string",
    "location": "string",
    "href": "string",
    "company": "string",
    "system": "string",
    "gbfs_href": "string",
    "source": "string",
    "license": "string",
    "ebikes": "boolean",
    "scooters": "boolean",
    "instances": "string",
}

STATIONS: Schema = {
    "network_id": "string",
    "station_id": "string",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
    "timestamp": "string",
    "bikes": "int",
    "free": "int",
    "extra": "string",
}

# The base tables with the date of the load that last supplied each row.
DATED_NETWORKS: Schema = {**NETWORKS, "last_load": "date"}
DATED_STATIONS: Schema = {**STATIONS, "last_load": "date"}

# A raw station record from a feed. All fields are strings because numbers may arrive quoted.
RAW_STATION: Schema = {
    "id": "string",
    "name": "string",
    "latitude": "string",
    "longitude": "string",
    "timestamp": "string",
    "bikes": "string",
    "free": "string",
    "free_bikes": "string",
    "empty_slots": "string",
    "extra": "string",
}

# The fields read from a network's `location` JSON.
LOCATION: Schema = {
    "latitude": "double",
    "longitude": "double",
    "city": "string",
    "country": "string",
}

# The fields read from a station's `extra` JSON. Flags and timestamps are strings until normalised.
EXTRA: Schema = {
    "renting": "string",
    "returning": "string",
    "last_updated": "string",
    "slots": "int",
    "ebikes": "int",
    "has_ebikes": "boolean",
    "payment": "array<string>",
    "payment-terminal": "boolean",
    "address": "string",
    "post_code": "string",
}

MART: Schema = {
    "network_id": "string",
    "network_name": "string",
    "network_latitude": "double",
    "network_longitude": "double",
    "city": "string",
    "country": "string",
    "company": "array<string>",
    "system": "string",
    "station_id": "string",
    "station_name": "string",
    "station_latitude": "double",
    "station_longitude": "double",
    "timestamp": "timestamp",
    "free_bikes": "int",
    "empty_slots": "int",
    "renting": "boolean",
    "returning": "boolean",
    "last_updated": "timestamp",
    "slots": "int",
    "ebikes": "int",
    "has_ebikes": "boolean",
    "payment": "array<string>",
    "payment_terminal": "boolean",
    "address": "string",
    "post_code": "string",
    "network_station": "string",
    "companies_count": "int",
}

POLLS: Schema = {
    "poll_id": "bigint",
    "network_id": "string",
    "station_id": "string",
    "reported_at": "timestamp",
    "received_at": "timestamp",
    "free_bikes": "int",
    "empty_slots": "int",
    "ebikes": "int",
    "renting": "boolean",
}

SNAPSHOT_FILES: Schema = {
    "snapshot_date": "date",
    "file_name": "string",
    "body": "string",
}

_LOAD_METADATA: Schema = {"record_id": "bigint", "load_date": "date"}

INPUT_TABLES: dict[str, Schema] = {
    "networks": NETWORKS,
    "stations": STATIONS,
    "network_records": {**_LOAD_METADATA, **NETWORKS},
    "station_records": {**_LOAD_METADATA, "network_id": "string", **RAW_STATION},
    "network_files": SNAPSHOT_FILES,
    "station_files": SNAPSHOT_FILES,
    "station_polls": POLLS,
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def to_struct_type(schema: Schema) -> str:
    """Format the schema as a `struct<...>` type string."""
    return f"struct<{to_ddl(schema)}>"
