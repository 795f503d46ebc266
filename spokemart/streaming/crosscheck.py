"""Cross-check daily snapshot records against live messages by station and event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokemart.functions.columns import prevent_inlining
from spokemart.functions.times import instant, period_number, seconds_between
from spokemart.operators.joins import lookup_join
from spokemart.operators.series import assign_time_slices
from spokemart.plans.ingest.records import get_accepted_stations
from spokemart.schemas import STATION_KEY
from spokemart.session import run_concurrently
from spokemart.storage.keyed import filter_by_scope
from spokemart.streaming.jobs import (
    StreamJob,
    day_partition_expr,
    each_once,
    expand_day_partitions,
)
from spokemart.streaming.polls import get_poll_schema

# Maximum time difference at which a snapshot record and a live message still match.
MATCH_TOLERANCE_S = 30 * 60

_STATION_KEY_SCHEMA = get_poll_schema(*STATION_KEY)
_RECORD_SCHEMA = {
    "record_id": "bigint",
    **_STATION_KEY_SCHEMA,
    "recorded_at": "timestamp",
    "bikes": "int",
}
_MESSAGES = get_poll_schema("poll_id", *STATION_KEY, "reported_at", "free_bikes")
_PAIR_SCHEMA = {
    "record_id": "bigint",
    "poll_id": "bigint",
    **_STATION_KEY_SCHEMA,
    "gap_s": "double",
    "snapshot_bikes": "int",
    "live_bikes": "int",
}


def union_crosscheck_streams(
    station_records_df: DataFrame, polls_df: DataFrame
) -> DataFrame:
    """Union both streams so that `SnapshotCrosscheck` can consume them with a single checkpoint."""
    records_df = station_records_df.drop("extra").select(F.struct("*").alias("record"))
    messages_df = polls_df.filter(F.isnotnull("reported_at")).select(
        F.struct(*_MESSAGES).alias("message")
    )
    return records_df.unionByName(messages_df, allowMissingColumns=True)


class SnapshotCrosscheck(StreamJob):
    """Maintain all matching record-message pairs, regardless of arrival order or lateness."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        record_partition_expr = day_partition_expr("recorded_at")
        pairs_schema = {**_PAIR_SCHEMA, "recorded_at": "timestamp"}
        self._records = self._table(
            "records", _RECORD_SCHEMA, ["record_id"], record_partition_expr
        )
        self._messages = self._table(
            "messages", _MESSAGES, ["poll_id"], day_partition_expr("reported_at")
        )
        self._pairs = self._table(
            "pairs", pairs_schema, ["record_id", "poll_id"], record_partition_expr
        )

    def apply(self, batch_df: DataFrame) -> None:
        records_df = get_accepted_stations(
            batch_df.filter(F.isnotnull("record")).select("record.*")
        )
        records_df = records_df.withColumn(
            "recorded_at", prevent_inlining(instant("timestamp"))
        )
        messages_df = batch_df.filter(F.isnotnull("message")).select("message.*")
        super().apply(
            records_df.select(*_RECORD_SCHEMA).unionByName(
                messages_df, allowMissingColumns=True
            )
        )

    def _merge(self, batch_df: DataFrame) -> None:
        records_df = batch_df.filter(F.isnotnull("recorded_at")).select(*_RECORD_SCHEMA)
        messages_df = batch_df.filter(F.isnotnull("reported_at")).select(*_MESSAGES)
        record_days, message_days = run_concurrently(
            self.spark,
            lambda: self._records.merge(records_df, each_once),
            lambda: self._messages.merge(messages_df, each_once),
        )
        # Include adjacent day partitions because a pair can span midnight.
        affected_days = record_days | expand_day_partitions(message_days, -1, 1)
        station_keys_df = batch_df.select(*STATION_KEY)
        pairs_df = _join_records_to_messages(
            filter_by_scope(self._records.read(affected_days), station_keys_df),
            filter_by_scope(
                self._messages.read(expand_day_partitions(affected_days, -1, 1)),
                station_keys_df,
            ),
        )
        self._pairs.revise(lambda _: pairs_df, affected_days, station_keys_df)

    def result(self) -> DataFrame:
        return self._pairs.read().select(*_PAIR_SCHEMA)


def _join_records_to_messages(
    records_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Join on station and time slice, so each record has about twice as many candidates as matches."""
    slice_length_s = 2 * MATCH_TOLERANCE_S
    sliced_records_df = assign_time_slices(
        records_df, "recorded_at", MATCH_TOLERANCE_S, MATCH_TOLERANCE_S, slice_length_s
    )
    sliced_messages_df = messages_df.withColumn(
        "slice", period_number("reported_at", slice_length_s)
    )
    gap_s = seconds_between("recorded_at", "reported_at")
    return (
        lookup_join(
            sliced_messages_df,
            sliced_records_df,
            ["slice", *STATION_KEY],
            condition=F.abs(gap_s) <= MATCH_TOLERANCE_S,
        )
        .withColumn("gap_s", gap_s)
        .withColumnsRenamed({"bikes": "snapshot_bikes", "free_bikes": "live_bikes"})
    )
