"""Deduplication of status polls into readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.functions.numbers import is_plausible_bike_count, total_docks
from spokemart.schemas import STATION_KEY

READING_KEY = (*STATION_KEY, "reported_at")


def readings(polls: DataFrame) -> DataFrame:
    """Deduplicate polls by station and report time, keeping the lowest `poll_id`.

    This drops duplicate deliveries, and repeats from a stale feed even if their counters differ.
    Rows with the same `poll_id` are identical, so each column can be aggregated independently.
    That avoids a sort and lets Spark prune unused columns.
    """
    value_columns = [name for name in polls.columns if name not in READING_KEY]
    return (
        polls.filter(F.isnotnull("reported_at"))
        .groupBy(*READING_KEY)
        .agg(*[F.min_by(name, "poll_id").alias(name) for name in value_columns])
    )


def get_fill_readings(polls: DataFrame) -> DataFrame:
    """Return readings with a valid fill level, adding `docks` (occupied plus empty)."""
    return (
        readings(polls)
        .withColumn("docks", total_docks("free_bikes", "empty_slots"))
        .filter(
            is_plausible_bike_count("free_bikes")
            & (F.col("empty_slots") >= 0)
            & (F.col("docks") > 0)
        )
    )
