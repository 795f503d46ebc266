"""Streaming jobs that maintain tables from the live status polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokemart.functions.columns import sum_columns
from spokemart.functions.numbers import is_not_depot
from spokemart.functions.times import HOUR_S, seconds_between, utc_hour
from spokemart.operators.joins import lookup_join
from spokemart.operators.ranking import first_per_key
from spokemart.plans.mart.build import get_network_countries
from spokemart.plans.usage.readings import READING_KEY, readings
from spokemart.schemas import POLLS, STATION_KEY, Schema
from spokemart.session import run_concurrently, temporary_settings
from spokemart.storage.folders import Folder
from spokemart.storage.keyed import filter_by_scope
from spokemart.storage.scratch import materialize
from spokemart.streaming.jobs import (
    StreamJob,
    day_partition_expr,
    each_once,
    expand_day_partitions,
)

# A message is late if it arrives more than this long after the time it reports.
LATENESS_THRESHOLD_S = HOUR_S

# Allow more than two open files per task to avoid a sort when writing to two partitions.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def get_poll_schema(*column_names: str) -> Schema:
    """Return the poll schema restricted to the given columns."""
    return {name: POLLS[name] for name in column_names}


class CleanReadings(StreamJob):
    """Deduplicate polls by station and report time. Polls without one go to `quarantine`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._readings = self._table(
            "readings", POLLS, READING_KEY, day_partition_expr("reported_at")
        )
        self.quarantine = self._table(
            "quarantine", POLLS, ["poll_id"], day_partition_expr("received_at")
        )

    def _land(self, df: DataFrame, folder: Folder) -> DataFrame:
        """Partition the batch by `untimed` (no report time) so each table reads only its rows."""
        flagged_df = df.withColumn("untimed", F.isnull("reported_at"))
        with temporary_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            return materialize(flagged_df, folder, split_by="untimed")

    def _merge(self, batch_df: DataFrame) -> None:
        missing_timestamp = F.col("untimed")
        run_concurrently(
            self.spark,
            lambda: self._readings.merge(batch_df.filter(~missing_timestamp), readings),
            lambda: self.quarantine.merge(
                batch_df.filter(missing_timestamp), each_once
            ),
        )

    def result(self) -> DataFrame:
        return self._readings.read()


class LatestStatus(StreamJob):
    """Track the latest status of each station. A late message never overwrites a newer one.

    The state is one row per station and does not grow over time, so it uses Spark's state store.
    """

    _STATUS = (
        "poll_id",
        "reported_at",
        "free_bikes",
        "empty_slots",
        "ebikes",
        "renting",
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = {
            **get_poll_schema(*STATION_KEY, *self._STATUS),
            "last_received_at": "timestamp",
        }
        self._status = self._table("status", schema, STATION_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Bitwise NOT reverses the id order, so the lowest id breaks ties on report time.
        sort_key = F.struct("reported_at", F.bitwise_not("poll_id"))
        return (
            stream_df.filter(F.isnotnull("reported_at"))
            .groupBy(*STATION_KEY)
            .agg(
                F.max_by(F.struct(*self._STATUS), sort_key).alias("newest"),
                F.max("received_at").alias("last_received_at"),
            )
            .select(*STATION_KEY, "newest.*", "last_received_at")
        )

    def _merge(self, batch_df: DataFrame) -> None:
        self._status.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._status.read()


class CountryAvailability(StreamJob):
    """Sum bikes and docks by country and UTC hour, using each station's last reading per hour."""

    _LAST = get_poll_schema(
        "poll_id", *STATION_KEY, "reported_at", "free_bikes", "empty_slots"
    )
    _STATION_HOUR, _COUNTRY_HOUR = ("hour_start", *STATION_KEY), (
        "hour_start",
        "country",
    )
    _TOTALS = ("stations", "empty_stations", "free_bikes", "empty_slots")
    _HOURS = {
        "hour_start": "timestamp",
        "country": "string",
        **dict.fromkeys(_TOTALS, "bigint"),
    }

    def __init__(self, spark: SparkSession, path: str, networks: DataFrame) -> None:
        super().__init__(spark, path)
        self._countries = get_network_countries(networks)
        schema = {"hour_start": "timestamp", **self._LAST}
        day_expr = day_partition_expr("hour_start")
        self._station_hours = self._table(
            "station_hours", schema, self._STATION_HOUR, day_expr
        )
        self._country_hours = self._table(
            "country_hours", self._HOURS, self._COUNTRY_HOUR, day_expr
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.isnotnull("reported_at")).select(*self._LAST)

    def _merge(self, batch_df: DataFrame) -> None:
        batch_df = batch_df.withColumn("hour_start", utc_hour("reported_at"))
        hours_df = batch_df.select("hour_start")
        latest_first = [F.desc("reported_at"), "poll_id"]
        affected_days = self._station_hours.merge(
            batch_df,
            lambda polls_df: first_per_key(polls_df, self._STATION_HOUR, latest_first),
        )
        network_hours_df = (
            filter_by_scope(self._station_hours.read(affected_days), hours_df)
            .filter(is_not_depot("free_bikes"))
            .groupBy("network_id", "hour_start")
            .agg(
                F.count("*").alias("stations"),
                F.count_if(F.col("free_bikes") == 0).alias("empty_stations"),
                *sum_columns("free_bikes", "empty_slots"),
            )
        )
        with_country_df = lookup_join(network_hours_df, self._countries, ["network_id"])
        totals_df = with_country_df.groupBy(*self._COUNTRY_HOUR).agg(
            *sum_columns(*self._TOTALS)
        )
        self._country_hours.revise(lambda _: totals_df, affected_days, hours_df)

    def result(self) -> DataFrame:
        return self._country_hours.read()


class FeedHealth(StreamJob):
    """Track missing values and delays per network over three-hour windows that slide hourly."""

    _MESSAGES = get_poll_schema(
        "poll_id", "network_id", "reported_at", "received_at", "free_bikes"
    )
    _COUNTS = ("messages", "untimed", "without_bikes", "late")
    _WINDOWS = {
        "network_id": "string",
        "window_start": "timestamp",
        **dict.fromkeys(_COUNTS, "bigint"),
        "max_delay_s": "double",
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        arrival_day_expr = day_partition_expr("received_at")
        window_keys = ("network_id", "window_start")
        self._messages = self._table(
            "messages", self._MESSAGES, ["poll_id"], arrival_day_expr
        )
        self._windows = self._table(
            "windows", self._WINDOWS, window_keys, day_partition_expr("window_start")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self._MESSAGES)

    def _merge(self, batch_df: DataFrame) -> None:
        # Include the previous day, because its last windows extend past midnight.
        affected_days = expand_day_partitions(
            self._messages.merge(batch_df, each_once), -1
        )
        networks_df = batch_df.select("network_id")
        delay_s = seconds_between("reported_at", "received_at")
        # Pre-aggregate by hour so the sliding windows replicate hourly rows, not every message.
        windows_df = (
            filter_by_scope(
                self._messages.read(expand_day_partitions(affected_days, 1)),
                networks_df,
            )
            .groupBy("network_id", utc_hour("received_at").alias("hour"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(F.isnull("reported_at")).alias("untimed"),
                F.count_if(F.isnull("free_bikes")).alias("without_bikes"),
                F.count_if(delay_s > LATENESS_THRESHOLD_S).alias("late"),
                F.max(delay_s).alias("max_delay_s"),
            )
            .groupBy("network_id", F.window("hour", "3 hours", "1 hour"))
            .agg(*sum_columns(*self._COUNTS), F.max("max_delay_s").alias("max_delay_s"))
            .withColumn("window_start", F.col("window.start"))
        )
        self._windows.revise(lambda _: windows_df, affected_days, networks_df)

    def result(self) -> DataFrame:
        return self._windows.read()
