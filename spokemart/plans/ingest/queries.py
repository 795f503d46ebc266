"""Entry points for ingestion. Any tables and reports are written under `output_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokemart.plans.ingest import files, loads, records
from spokemart.plans.ingest.archive import extract_archived_snapshots
from spokemart.plans.mart.build import flatten_extra
from spokemart.schemas import DATED_NETWORKS, DATED_STATIONS, NETWORKS, STATION_KEY
from spokemart.session import run_concurrently
from spokemart.sources.snapshots import read_directory_files, read_station_files
from spokemart.sources.tables import read_table, read_tables
from spokemart.storage.reports import write_report
from spokemart.storage.scratch import materialize, resolve_output_folder
from spokemart.storage.tables import Table


def scan_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every element of the archived directory files, and whether a load would keep it.

    `fate` is `kept` for the first record per id and day, else `duplicate`, `no_id` or `not_object`.
    A malformed file produces a single `bad_file` row. Use this to investigate a missing network.
    """
    snapshots = extract_archived_snapshots(spark, data_dir, "network_files")
    return files.list_directory_records(read_directory_files(spark, snapshots))


def scan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the archived station files, typed, with its file and position.

    Malformed files produce no rows. Nothing is deduplicated, so any value can be traced to its file.
    """
    snapshots = extract_archived_snapshots(spark, data_dir, "station_files")
    return files.list_station_records(read_station_files(spark, snapshots))


def triage_station_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every archived station file before loading, and write a report of malformed ones.

    `status` is `ok`, `empty`, `corrupt`, `wrong_shape` or `ignored`; see `files.parse_envelopes`.
    """
    snapshots = extract_archived_snapshots(spark, data_dir, "station_files")
    file_statuses = files.triage_station_files(read_station_files(spark, snapshots))
    triaged = materialize(file_statuses.hint("rebalance"))
    malformed = triaged.filter(triaged["status"].isin(*files.DAMAGED_STATUSES))
    write_report(malformed, resolve_output_folder(spark, output_dir), "damaged_files")
    return triaged


def station_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw station record's key: its id, or a hash of network, name and coordinates.

    Many feeds omit the id. The hash is a stable surrogate key for matching records across loads.
    """
    conformed = records.conform_stations(read_table(spark, data_dir, "station_records"))
    is_hashed = conformed["id"].isNull().alias("hashed")
    return conformed.select(
        "record_id", *STATION_KEY, is_hashed, "latitude", "longitude"
    )


def dedup_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first directory record per network and load, with its occurrence count.

    `conflicting` flags networks whose duplicates differ in any column, meaning that read order
    determined which values are stored.
    """
    accepted = records.get_accepted_networks(
        read_table(spark, data_dir, "network_records")
    )
    value_columns = [name for name in NETWORKS if name != "id"]
    return records.deduplicate_with_counts(
        accepted, ["load_date", "id"], shown=value_columns, compared=value_columns
    )


def dedup_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first accepted record per station and load, with its occurrence count.

    `conflicting` flags stations whose duplicates differ in a counter. Rejected records are reported.
    """
    raw = read_table(spark, data_dir, "station_records")
    write_report(
        records.get_rejected_stations(raw),
        resolve_output_folder(spark, output_dir),
        "rejected",
    )
    return records.deduplicate_with_counts(
        records.get_accepted_stations(raw),
        ["load_date", *STATION_KEY],
        shown=["name", "latitude", "longitude", "timestamp", "bikes", "free"],
        compared=["bikes", "free"],
    )


def upsert_networks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a backlog of loads into the network directory in one pass and store the result.

    `last_load` is the load that supplied a row, null if none did. Records without id are reported.
    """
    output = resolve_output_folder(spark, output_dir)
    networks, raw = read_tables(spark, data_dir, "networks", "network_records")
    table = Table(spark, f"{output}/merged_networks", DATED_NETWORKS)
    run_concurrently(
        spark,
        lambda: table.replace(records.apply_network_loads(networks, raw)),
        lambda: write_report(raw.filter(raw["id"].isNull()), output, "without_id"),
    )
    return table.read()


def upsert_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a backlog of loads into the stations in one pass and store the result.

    `last_load` is the load that supplied a row, null if none did. Rejected records are reported.
    """
    output = resolve_output_folder(spark, output_dir)
    stations, raw = read_tables(spark, data_dir, "stations", "station_records")
    table = Table(spark, f"{output}/merged_stations", DATED_STATIONS)
    run_concurrently(
        spark,
        lambda: table.replace(records.apply_station_loads(stations, raw)),
        lambda: write_report(records.get_rejected_stations(raw), output, "rejected"),
    )
    return table.read()


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw station record's timestamp as a UTC instant, with its source format.

    `form` is `iso`, `day_first`, `epoch_s` or `epoch_ms`, or else `missing` or `unreadable`.
    """
    return records.parse_timestamps(read_table(spark, data_dir, "station_records"))


def flatten_station_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw station record's free-form `extra` JSON into the mart's ten typed columns."""
    return flatten_extra(
        read_table(spark, data_dir, "station_records").select("record_id", "extra")
    )
