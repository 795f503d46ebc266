"""Incremental gaps-and-islands detection per station: empty intervals and reporting sessions.

A late reading can start, extend, split or merge runs of any length, but a batch should not rescan a
station's full history. Runs are therefore computed in three steps:

1. Merge each day's readings into *fragments*. All are completed runs except the first and last of
   the day, its *edges*.
2. Merge the daily edges within each 32-day *block*, which completes all but the block's edges.
3. Merge the block edges, two per station and block, across the full history.

A batch reruns these steps only for the stations it contains, and the first two only for the days
and blocks it has rows for.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokemart.functions.times import DAY_S, HOUR_S, period_number, seconds_between
from spokemart.operators.series import merge_runs
from spokemart.plans.usage.readings import READING_KEY, readings
from spokemart.schemas import STATION_KEY
from spokemart.storage.keyed import KeyedTable, filter_by_scope
from spokemart.streaming.jobs import StreamJob, day_partition_expr
from spokemart.streaming.polls import get_poll_schema

# A gap longer than this between readings ends a reporting session.
SESSION_GAP_S = 3 * HOUR_S

_BLOCK_DAYS = 32
_DAY_PARTITION_EXPR = day_partition_expr("first_at")
_BLOCK_PARTITION_EXPR = f"{_DAY_PARTITION_EXPR} DIV {_BLOCK_DAYS}"

# `ended_at` is the time of the first reading after a run, or null if there is none yet.
_RUN_SCHEMA = {
    **get_poll_schema(*STATION_KEY),
    "first_at": "timestamp",
    "last_at": "timestamp",
    "ended_at": "timestamp",
    "readings": "bigint",
}
_FRAGMENT_SCHEMA = {**_RUN_SCHEMA, "holds": "boolean", "at_edge": "boolean"}
_COMPLETED_RUN_SCHEMA = {**_RUN_SCHEMA, "found_in": "string"}


class Runs(StreamJob):
    """Track each station's runs of consecutive readings that satisfy a predicate.

    The predicate `holds` may reference the poll columns listed in `values`. Readings for which it
    is null are skipped. If `max_gap_s` is set, a longer gap between readings also ends a run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        holds: Column,
        values: Sequence[str] = (),
        max_gap_s: int | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._holds = holds
        self._max_gap_s = max_gap_s
        reading_schema = get_poll_schema("poll_id", *READING_KEY, *values)
        run_keys = (*STATION_KEY, "first_at")
        self._readings = self._table(
            "readings", reading_schema, READING_KEY, day_partition_expr("reported_at")
        )
        self._by_day = self._table(
            "by_day", _FRAGMENT_SCHEMA, run_keys, _DAY_PARTITION_EXPR
        )
        self._by_block = self._table(
            "by_block", _FRAGMENT_SCHEMA, run_keys, _BLOCK_PARTITION_EXPR
        )
        self._runs = self._table(
            "runs", _COMPLETED_RUN_SCHEMA, (*run_keys, "found_in"), "found_in"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.isnotnull("reported_at")).select(
            *self._readings.schema
        )

    def _merge(self, batch_df: DataFrame) -> None:
        stations_df = batch_df.select(*STATION_KEY)

        def read_for_stations(
            table: KeyedTable, partitions: Collection[str] | None = None
        ) -> DataFrame:
            return filter_by_scope(table.read(partitions), stations_df)

        days = self._readings.merge(batch_df, readings)
        initial_runs_df = self._runs_of_one(read_for_stations(self._readings, days))
        self._by_day.revise(
            lambda _: self._condense(initial_runs_df, period_days=1), days, stations_df
        )

        blocks = {str(int(day) // _BLOCK_DAYS) for day in days}
        day_edges_df = read_for_stations(
            self._by_day, _blocks_to_day_partitions(blocks)
        ).filter("at_edge")
        self._by_block.revise(
            lambda _: self._condense(day_edges_df, _BLOCK_DAYS), blocks, stations_df
        )

        cross_block_df = self._condense(
            read_for_stations(self._by_block).filter("at_edge")
        )
        runs_df = (
            _get_completed_runs(
                read_for_stations(self._by_day, days), "day", _DAY_PARTITION_EXPR
            )
            .unionByName(
                _get_completed_runs(
                    read_for_stations(self._by_block, blocks),
                    "block",
                    _BLOCK_PARTITION_EXPR,
                )
            )
            .unionByName(cross_block_df.withColumn("found_in", F.lit("all")))
        )
        run_partitions = [
            *(f"day-{day}" for day in days),
            *(f"block-{block}" for block in blocks),
            "all",
        ]
        self._runs.revise(
            lambda _: runs_df.filter("holds"), run_partitions, stations_df
        )

    def result(self) -> DataFrame:
        return self._runs.read().select(*_RUN_SCHEMA)

    def _runs_of_one(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.filter(self._holds.isNotNull()).select(
            *STATION_KEY,
            F.col("reported_at").alias("first_at"),
            F.col("reported_at").alias("last_at"),
            F.lit(None).cast("timestamp").alias("ended_at"),
            F.lit(1).alias("readings"),
            self._holds.alias("holds"),
        )

    def _condense(
        self, runs_df: DataFrame, period_days: int | None = None
    ) -> DataFrame:
        """Merge contiguous runs within each period, or across the full history by default."""
        period = (
            period_number("first_at", period_days * DAY_S) if period_days else F.lit(0)
        )
        is_continuation = F.isnull("previous.ended_at") & (
            F.col("previous.holds") == F.col("holds")
        )
        if self._max_gap_s is not None:
            is_continuation &= (
                seconds_between("previous.last_at", "first_at") <= self._max_gap_s
            )
        agg_exprs = F.every("holds").alias("holds"), F.max("ended_at").alias("ended_at")

        keys = (*STATION_KEY, "period")
        window = Window.partitionBy(*keys).orderBy("first_at")
        prev_start = F.lag("first_at").over(window)
        next_start = F.lead("first_at").over(window)
        ended_at = F.coalesce("ended_at", next_start)
        at_edge = prev_start.isNull() | next_start.isNull()
        return (
            merge_runs(
                runs_df.withColumn("period", period), keys, is_continuation, *agg_exprs
            )
            .withColumns({"ended_at": ended_at, "at_edge": at_edge})
            .select(*_FRAGMENT_SCHEMA)
        )


class ReportingSessions(Runs):
    """Sessionize each station's reports so that outages appear as gaps between sessions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, holds=F.lit(True), max_gap_s=SESSION_GAP_S)

    def result(self) -> DataFrame:
        return (
            super().result().drop("ended_at").withColumnRenamed("readings", "reports")
        )


class EmptySpells(Runs):
    """Track the intervals when each station had no bikes. `ended_at` is null until it is refilled.

    Null and negative bike counts neither start nor end an interval.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        bikes = F.col("free_bikes")
        super().__init__(
            spark, path, holds=F.when(bikes >= 0, bikes == 0), values=["free_bikes"]
        )

    def result(self) -> DataFrame:
        return (
            super().result().drop("last_at").withColumnRenamed("first_at", "started_at")
        )


def _blocks_to_day_partitions(blocks: set[str]) -> set[str]:
    return {
        str(int(block) * _BLOCK_DAYS + day)
        for block in blocks
        for day in range(_BLOCK_DAYS)
    }


def _get_completed_runs(
    fragments_df: DataFrame, level: str, partition_expr: str
) -> DataFrame:
    """Return the fragments that are completed runs, with their day or block in `found_in`."""
    found_in = F.concat_ws("-", F.lit(level), F.expr(partition_expr))
    return fragments_df.filter(~F.col("at_edge")).withColumn("found_in", found_in)
