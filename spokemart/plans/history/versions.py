"""SCD Type 2 history of each station's name, position and capacity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokemart.plans.history.changes import get_latest_load_date
from spokemart.plans.ingest.records import (
    get_accepted_stations,
    deduplicate_within_load,
)
from spokemart.plans.mart.build import flatten_extra
from spokemart.schemas import STATION_KEY
from spokemart.storage.tables import Table

HISTORY_SCHEMA = {
    "network_id": "string",
    "station_id": "string",
    "version": "int",
    "valid_from": "date",
    "valid_to": "date",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
    "slots": "int",
    "loads": "bigint",
}

_TRACKED_COLUMNS = ("name", "latitude", "longitude", "slots")


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the history table. `valid_to` is exclusive, and null for the current version."""
    return Table(spark, path, HISTORY_SCHEMA)


def select_tracked_values(records: DataFrame) -> DataFrame:
    """Select the trimmed name, position and capacity, deduplicated by station and `load_date`."""
    # Extract `slots` first to keep the rest of the JSON out of the shuffle.
    flattened = flatten_extra(get_accepted_stations(records), "slots").withColumn(
        "name", F.trim("name")
    )
    return deduplicate_within_load(flattened).select(
        *STATION_KEY, "load_date", *_TRACKED_COLUMNS
    )


def extend_history(history: DataFrame, records: DataFrame) -> DataFrame:
    """Extend the history with later loads. Closed versions pass through without a shuffle."""
    incoming = select_tracked_values(records).withColumnRenamed(
        "load_date", "valid_from"
    )
    station_window = Window.partitionBy(*STATION_KEY).orderBy("valid_from")
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    first_version = F.coalesce(F.first("version").over(station_window), F.lit(1))
    versions = (
        history.filter(F.isnull("valid_to"))
        .unionByName(incoming.withColumn("loads", F.lit(1)), allowMissingColumns=True)
        .withColumn(
            "changed", F.lag(tracked_values).over(station_window) != tracked_values
        )
        .withColumn(
            "version",
            (first_version + F.count_if("changed").over(station_window)).cast("int"),
        )
        .groupBy(*STATION_KEY, "version", *_TRACKED_COLUMNS)
        .agg(F.min("valid_from").alias("valid_from"), F.sum("loads").alias("loads"))
        .withColumn("valid_to", F.lead("valid_from").over(station_window))
    )
    return history.filter(F.isnotnull("valid_to")).unionByName(versions)


def merge_loads(history: Table, records: DataFrame) -> None:
    """Merge only loads newer than the table's high-water mark, so that reruns are idempotent."""
    if high_water_mark := history.note().get("merged_through"):
        records = records.filter(
            F.col("load_date") > date.fromisoformat(high_water_mark)
        )
    if latest_load_date := get_latest_load_date(records):
        commit_metadata = {"merged_through": str(latest_load_date)}
        history.update(
            lambda stored: extend_history(stored, records), note=commit_metadata
        )
