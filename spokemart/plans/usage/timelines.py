"""Time-series metrics over each station's readings.

Each has a bounded lookback or lookahead, so data is partitioned by station *and day*, with that
much overlap. This keeps a long history or a high-volume station from landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.numbers import floor_div, percent, is_plausible_bike_count
from spokemart.functions.times import (
    DAY_S,
    DAY_US,
    HOUR_S,
    HOUR_US,
    SECOND_US,
    date_from_epoch_day,
    seconds_between,
    utc_day,
)
from spokemart.operators.joins import lookup_join
from spokemart.operators.series import slice_window, assign_time_slices, trailing_median
from spokemart.plans.history.changes import get_latest_load_date
from spokemart.plans.history.versions import select_tracked_values
from spokemart.plans.usage.readings import readings
from spokemart.schemas import STATION_KEY


def compute_daily_turnover(polls: DataFrame, max_gap_s: int = 3 * HOUR_S) -> DataFrame:
    """Sum bikes taken and returned per station and UTC day, skipping gaps over `max_gap_s`."""
    window = slice_window(STATION_KEY, "reported_at")
    gap_s = seconds_between(F.lag("reported_at").over(window), "reported_at")
    delta = F.when(
        gap_s <= max_gap_s, F.col("free_bikes") - F.lag("free_bikes").over(window)
    )
    return (
        assign_time_slices(
            readings(polls).filter(is_plausible_bike_count("free_bikes")),
            "reported_at",
            back_s=max_gap_s,
        )
        .withColumn("step", delta)
        .filter("own")
        .groupBy(*STATION_KEY, "slice")
        .agg(
            date_from_epoch_day(F.col("slice")).alias("day"),
            F.count("*").alias("readings"),
            F.sum(F.greatest(-F.col("step"), F.lit(0))).alias("taken"),
            F.sum(F.greatest("step", F.lit(0))).alias("returned"),
            F.min("free_bikes").alias("min_bikes"),
            F.max("free_bikes").alias("max_bikes"),
        )
        .drop("slice")
    )


def compute_service_levels(polls: DataFrame, max_age_s: int = 2 * HOUR_S) -> DataFrame:
    """Sum the seconds that stations were observed, empty and full, per network and UTC day."""
    day, duration_s = F.col("day"), F.col("held_s")
    duration_us = F.least("end_us", (day + 1) * DAY_US) - F.greatest(
        "start_us", day * DAY_US
    )
    return (
        _with_validity_interval(
            readings(polls).filter(is_plausible_bike_count("free_bikes")), max_age_s
        )
        .withColumn(
            "day",
            F.explode(F.sequence("slice", floor_div(F.col("end_us") - 1, DAY_US))),
        )
        .withColumn("held_s", duration_us / SECOND_US)
        .groupBy("network_id", date_from_epoch_day(day).alias("day"))
        .agg(
            F.sum(duration_s).alias("covered_s"),
            F.sum(F.when(F.col("free_bikes") == 0, duration_s).otherwise(0)).alias(
                "empty_s"
            ),
            F.sum(F.when(F.col("empty_slots") == 0, duration_s).otherwise(0)).alias(
                "full_s"
            ),
            (F.sum(F.col("free_bikes") * duration_s) / F.sum(duration_s)).alias(
                "mean_bikes"
            ),
        )
    )


def forward_fill_hourly_status(
    polls: DataFrame, max_age_s: int = 6 * HOUR_S
) -> DataFrame:
    """Forward-fill station status to each UTC hour, using readings less than `max_age_s` old."""
    first_hour = floor_div(F.col("start_us") - 1, HOUR_US) + 1
    last_hour = floor_div(F.col("end_us") - 1, HOUR_US)
    hour_us = F.col("hour") * HOUR_US
    return (
        _with_validity_interval(
            readings(polls).filter(F.isnotnull("free_bikes")), max_age_s
        )
        .filter(first_hour <= last_hour)
        .withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .select(
            *STATION_KEY,
            F.timestamp_micros(hour_us).alias("hour_start"),
            "reported_at",
            "free_bikes",
            "empty_slots",
            (hour_us - F.col("start_us") >= HOUR_US).alias("carried"),
        )
    )


def detect_counter_spikes(
    polls: DataFrame, threshold: int = 50, lookback_s: int = DAY_S, min_history: int = 6
) -> DataFrame:
    """Return readings that differ from the station's trailing median by more than `threshold`."""
    columns = ("poll_id", *STATION_KEY, "reported_at", "free_bikes")
    bike_counts = readings(polls).filter(F.isnotnull("free_bikes")).select(*columns)
    # A median lies between min and max, so skip slices (nearly all) too narrow in range to spike.
    bikes = F.col("free_bikes")
    window = Window.partitionBy(*STATION_KEY, "slice")
    spread = F.max(bikes).over(window).cast("bigint") - F.min(bikes).over(window)
    candidates = (
        assign_time_slices(bike_counts, "reported_at", back_s=lookback_s)
        .withColumn("spread", spread)
        .filter(F.col("spread") > threshold)
    )
    return (
        trailing_median(
            candidates, STATION_KEY, "reported_at", "free_bikes", lookback_s
        )
        .filter(
            (F.col("history") >= min_history)
            & (F.abs(bikes - F.col("median")) > threshold)
        )
        .select(*columns, "history", F.col("median").alias("median_bikes"))
    )


def join_readings_as_of_load(polls: DataFrame, station_records: DataFrame) -> DataFrame:
    """Join each reading to the name and capacity in the station's latest load as of its UTC day.

    The join is bucketed by week, so a reading is compared only with loads effective in that week,
    however long the history. Dates after the latest load fall into that load's bucket.
    """
    latest_load_date = F.lit(get_latest_load_date(station_records)).cast("date")

    def to_week(day: Column) -> Column:
        return F.floor(F.unix_date(F.least(day, latest_load_date)) / 7)

    day = F.col("day")
    valid_from = F.col("load_date")
    valid_to = F.col("until")
    loads = (
        select_tracked_values(station_records)
        .withColumn(
            "until",
            F.lead(valid_from).over(
                Window.partitionBy(*STATION_KEY).orderBy(valid_from)
            ),
        )
        .withColumn(
            "week", F.explode(F.sequence(to_week(valid_from), to_week(valid_to)))
        )
    )
    dated_readings = readings(polls).withColumn("day", utc_day("reported_at"))
    is_effective = (valid_from <= day) & (valid_to.isNull() | (day < valid_to))
    join_keys = [*STATION_KEY, "week"]
    return lookup_join(
        dated_readings.withColumn("week", to_week(day)),
        loads,
        join_keys,
        "left",
        is_effective,
    ).select(
        "poll_id",
        *STATION_KEY,
        "free_bikes",
        "load_date",
        F.col("name").alias("station_name"),
        "slots",
        F.when(F.col("slots") > 0, percent("free_bikes", "slots")).alias("fill_pct"),
    )


def _with_validity_interval(df: DataFrame, max_age_s: int) -> DataFrame:
    """Add each reading's validity interval, `start_us` to `end_us`, capped at `max_age_s`."""
    start_us = F.unix_micros("reported_at")
    next_us = F.lead(start_us).over(slice_window(STATION_KEY, "reported_at"))
    interval = {
        "start_us": start_us,
        "end_us": F.least(next_us, start_us + max_age_s * SECOND_US),
    }
    return (
        assign_time_slices(df, "reported_at", ahead_s=max_age_s)
        .withColumns(interval)
        .filter("own")
    )
