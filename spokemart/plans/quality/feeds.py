"""Reports on freshness, frozen feeds, outages and coverage. None of these fails the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.numbers import percent
from spokemart.functions.times import DAY_S, HOUR_S, instant, seconds_between, utc_hour
from spokemart.operators.ranking import number_rows
from spokemart.plans.ingest.records import kept_stations
from spokemart.schemas import STATION_KEY, STATIONS

# Stations report about hourly, so a network with no messages for longer than this is down.
OUTAGE_HOURS = 3

_NETWORK_LOAD_KEY = ("network_id", "load_date")


def feed_freshness(station_records: DataFrame, stale_after_s: int = DAY_S) -> DataFrame:
    """Report record age per load and network as of 00:00 UTC, when the daily run starts.

    The median is exact. Spark's built-in median would hold all of a network's ages in one task's
    memory, so this uses distributed row numbering and selects the middle rows instead.
    """
    midnight = F.timestamp_seconds(F.unix_date("load_date").cast("bigint") * DAY_S)
    age_s = seconds_between(instant("timestamp"), midnight)
    record_ages = (
        kept_stations(station_records)
        .select(*_NETWORK_LOAD_KEY, "record_id", age_s.alias("age_s"))
        .withColumn("untimed", F.isnull("age_s"))
    )
    age = F.col("age_s")
    is_median_row = F.abs(2 * F.col("position") + 1 - F.col("group_size")) <= 1
    ranked = number_rows(
        record_ages, [*_NETWORK_LOAD_KEY, "untimed"], [age, "record_id"]
    )
    return ranked.groupBy("load_date", "network_id").agg(
        F.count("*").alias("stations"),
        F.count_if("untimed").alias("untimed"),
        F.count_if(age > stale_after_s).alias("stale"),
        F.avg(F.when(is_median_row, age)).alias("median_age_s"),
        F.max(age).alias("max_age_s"),
    )


def frozen_feeds(station_records: DataFrame) -> DataFrame:
    """Find loads whose deduplicated records are identical to the network's previous load.

    `fresh_on` is the load date when the content last changed, and `repeats` counts the loads since
    then. Loads are compared by an order-independent 64-bit checksum, which avoids a station-level
    self-join.
    """
    # Hashed as JSON, since a plain hash skips nulls and (null, 1) would collide with (1, null).
    checksum = F.bit_xor(F.xxhash64(F.to_json(F.struct(*STATIONS))))
    window = Window.partitionBy("network_id").orderBy("load_date")
    is_fresh = ~F.equal_null("checksum", F.lag("checksum").over(window))
    last_fresh = F.max(F.when(F.col("is_fresh"), F.struct("load_date", "number"))).over(
        window
    )
    return (
        kept_stations(station_records)
        .groupBy(*_NETWORK_LOAD_KEY)
        .agg(F.count("*").alias("stations"), checksum.alias("checksum"))
        .withColumns({"is_fresh": is_fresh, "number": F.row_number().over(window)})
        .withColumn("last_fresh", last_fresh)
        .filter(~F.col("is_fresh"))
        .select(
            *_NETWORK_LOAD_KEY,
            "stations",
            F.col("last_fresh.load_date").alias("fresh_on"),
            (F.col("number") - F.col("last_fresh.number")).alias("repeats"),
        )
    )


def network_outages(polls: DataFrame, min_hours: int = OUTAGE_HOURS) -> DataFrame:
    """Find gaps longer than `min_hours` between the messages received from each network.

    An ongoing outage has a null `silent_until` and is measured up to the latest message from any
    network. Only the first and last message of each hour can bound an outage, so messages are
    pre-aggregated by hour before the window is applied.
    """
    latest_received_at = polls.agg(F.max("received_at")).scalar()
    window = Window.partitionBy("network_id").orderBy("silent_from")
    gap_s = seconds_between(
        "silent_from", F.coalesce("silent_until", latest_received_at)
    )
    return (
        polls.groupBy("network_id", utc_hour("received_at"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("silent_from"),
        )
        .withColumn("silent_until", F.lead("first_at").over(window))
        .select(
            "network_id", "silent_from", "silent_until", (gap_s / HOUR_S).alias("hours")
        )
        .filter(F.col("hours") > min_hours)
    )


def compute_live_coverage(stations: DataFrame, polls: DataFrame) -> DataFrame:
    """Count stations per network: `stored`, stored and `polled`, and `unknown` (only in polls)."""
    last_polled = polls.groupBy(*STATION_KEY).agg(
        F.max("received_at").alias("received_at")
    )
    stored = stations.select(*STATION_KEY, F.lit(True).alias("is_stored"))
    return (
        stored.join(last_polled, list(STATION_KEY), "full")
        .groupBy("network_id")
        .agg(
            F.count("is_stored").alias("stored"),
            F.count_if(F.col("is_stored") & F.isnotnull("received_at")).alias("polled"),
            F.count_if(F.isnull("is_stored")).alias("unknown"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("polled_pct", percent("polled", "stored"))
    )
