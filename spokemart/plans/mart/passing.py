"""Apply the quality gate per network, so that one bad feed cannot block publishing the others.

A *state* is the base tables either as stored or after a given load. Replaying a backlog state by
state would leave each network at the last state in which it passed. Instead, that state is found
for all networks in one pass, and the mart is built and published once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.columns import prevent_inlining, zero_if_null
from spokemart.operators.joins import lookup_join
from spokemart.plans.ingest import records
from spokemart.plans.mart.build import mart_rows
from spokemart.plans.quality.gate import GATED_FIELDS, select_gated_values
from spokemart.plans.warehouse import Warehouse
from spokemart.schemas import STATION_KEY, STATIONS
from spokemart.storage.reports import write_report
from spokemart.storage.scratch import materialize


def publish_passing(
    warehouse: Warehouse,
    networks: DataFrame,
    stations: DataFrame,
    network_records: DataFrame,
    station_records: DataFrame,
) -> DataFrame:
    """Publish each network's last passing state, and return one summary row per listed network.

    A network passes in a state if it is listed and none of its stations has an unparseable gated
    value. `as_of` is the load date of its last passing state, or null if that is the stored state
    or it never passed. `offenders` is its current number of invalid stations. The last three
    columns are read back from the live mart.
    """
    distinct_dates = (
        network_records.select("load_date")
        .union(station_records.select("load_date"))
        .distinct()
    )
    load_dates = sorted(load_date for (load_date,) in distinct_dates.collect())
    network_versions = records.get_accepted_networks(network_records)
    network_versions = network_versions.unionByName(networks, allowMissingColumns=True)
    station_versions = records.kept_stations(station_records).select(
        *STATIONS, "load_date", "record_id"
    )
    station_versions = materialize(station_versions).unionByName(
        stations, allowMissingColumns=True
    )

    invalid_counts = materialize(
        _count_invalid_stations_by_state(network_versions, station_versions, load_dates)
    )
    write_report(
        invalid_counts.filter(F.col("offenders") > 0), warehouse.path, "held_back"
    )
    is_passing = F.col("offenders") == 0
    state_order = F.struct("load_date")
    gate_results = materialize(
        invalid_counts.groupBy("network_id").agg(
            F.bool_or(is_passing).alias("ever_passed"),
            F.max(F.when(is_passing, F.col("load_date"))).alias("as_of"),
            F.max_by("offenders", state_order).alias("offenders"),
        )
    )

    cutoffs = gate_results.filter("ever_passed").select("network_id", "as_of")
    mart = mart_rows(
        _get_rows_as_of(network_versions, cutoffs.toDF("id", "as_of"), ["id"]),
        _get_rows_as_of(station_versions, cutoffs, STATION_KEY),
    )
    warehouse.mart.publish(warehouse.mart.stage(materialize(mart)))

    live_summary = warehouse.mart.live().groupBy("network_id", "network_name")
    live_summary = live_summary.agg(
        F.count("station_id").alias("stations"), F.sum("free_bikes").alias("free_bikes")
    )
    status = (
        F.when(is_passing, "current")
        .when(F.col("ever_passed"), "held")
        .otherwise("unpublished")
    )
    return gate_results.join(live_summary, "network_id", "left").select(
        "network_id",
        status.alias("status"),
        "as_of",
        "offenders",
        "network_name",
        zero_if_null("stations").alias("stations"),
        "free_bikes",
    )


def _count_invalid_stations_by_state(
    network_versions: DataFrame, station_versions: DataFrame, load_dates: list[date]
) -> DataFrame:
    """Count each network's invalid stations in every state in which the network is listed.

    The count is a running sum of deltas between consecutive versions of each station. The stored
    state has a null `load_date`.
    """
    parse_failures = [
        F.isnotnull(name) & parse(name).isNull() for name, parse in GATED_FIELDS.items()
    ]
    station_window = Window.partitionBy(*STATION_KEY).orderBy("load_date")
    deltas = (
        select_gated_values(station_versions, "load_date")
        .withColumn(
            "offends", prevent_inlining(F.greatest(*parse_failures).cast("int"))
        )
        .withColumn(
            "step", F.col("offends") - F.lag("offends", 1, 0).over(station_window)
        )
        .select("network_id", "load_date", "step")
    )
    state_dates = F.explode(F.array(F.lit(None).cast("date"), *map(F.lit, load_dates)))
    network_states = (
        network_versions.groupBy(F.col("id").alias("network_id"))
        .agg(F.min(F.struct("load_date")).alias("since"))
        .withColumn("load_date", state_dates)
        .select(
            "network_id",
            "load_date",
            (F.struct("load_date") >= F.col("since")).alias("listed"),
        )
    )
    cumulative_window = Window.partitionBy("network_id").orderBy("load_date")
    return (
        deltas.unionByName(network_states, allowMissingColumns=True)
        .groupBy("network_id", "load_date")
        .agg(F.sum("step").alias("step"), F.bool_or("listed").alias("listed"))
        .withColumn("offenders", zero_if_null(F.sum("step").over(cumulative_window)))
        .filter("listed")
        .select("network_id", "load_date", "offenders")
    )


def _get_rows_as_of(
    versions: DataFrame, cutoffs: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the latest version of each row at its network's `as_of` date in `cutoffs`."""
    within_cutoff = F.isnull("load_date") | (F.col("load_date") <= F.col("as_of"))
    return records.get_latest_rows(
        lookup_join(versions, cutoffs, keys[:1], "left_semi", within_cutoff), keys
    )
