"""Evaluate how a backlog of loads would affect the quality gate, without building a mart."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.columns import alias_columns, zero_if_null, sum_columns
from spokemart.operators.joins import lookup_join
from spokemart.plans.ingest import records
from spokemart.plans.quality.gate import (
    GATED_FIELDS,
    select_gated_values,
    offenders,
    count_present_by_network,
)
from spokemart.schemas import STATION_KEY

_COUNTS = (
    "stations",
    "renting_present",
    "renting_parsed",
    "timestamp_present",
    "timestamp_parsed",
)


def row_funnel(network_records: DataFrame, station_records: DataFrame) -> DataFrame:
    """Reconcile row counts per load: raw - rejected - duplicates - orphans + markers = mart rows."""
    raw, accepted, deduped, listed = map(F.col, ("raw", "accepted", "kept", "listed"))
    record_counts = (
        records.conform_stations(station_records)
        .groupBy(*records.STATION_LOAD_KEY)
        .agg(F.count("*").alias("raw"), F.count_if(accepted).alias("accepted"))
        .groupBy("network_id", "load_date")
        .agg(*sum_columns("raw", "accepted"), F.count_if(accepted > 0).alias("kept"))
    )
    # Records with a null ID do not count as networks, but their load must still be reported.
    directory = network_records.select(
        F.col("id").alias("network_id"), "load_date", F.isnotnull("id").alias("listed")
    )
    return (
        record_counts.join(directory.distinct(), ["network_id", "load_date"], "full")
        .fillna({"raw": 0, "accepted": 0, "kept": 0, "listed": False})
        .groupBy("load_date")
        .agg(
            F.sum(raw).alias("raw_records"),
            F.sum(raw - accepted).alias("rejected"),
            F.sum(accepted - deduped).alias("duplicates"),
            F.count_if(listed).alias("networks"),
            F.sum(F.when(listed, 0).otherwise(deduped)).alias("orphans"),
            F.count_if(listed & (deduped == 0)).alias("markers"),
            F.sum(F.when(listed, F.greatest(deduped, F.lit(1))).otherwise(0)).alias(
                "mart_rows"
            ),
        )
    )


def orphan_networks(
    networks: DataFrame, stations: DataFrame, network_records: DataFrame
) -> DataFrame:
    """Return orphan station counts per unlisted network and the first load date that lists it."""
    network_id = F.col("id").alias("network_id")
    first_listed = network_records.groupBy(network_id).agg(
        F.min("load_date").alias("first_listed")
    )
    return (
        count_present_by_network(stations)
        .join(networks.select(network_id), "network_id", "left_anti")
        .join(first_listed, "network_id", "left")
    )


def find_gate_violations(
    networks: DataFrame,
    stations: DataFrame,
    network_records: DataFrame,
    station_records: DataFrame,
) -> DataFrame:
    """Return the raw values that would block publication once the whole backlog is applied."""
    latest = records.get_latest_rows(
        _get_gated_value_history(stations, station_records), STATION_KEY
    )
    network_ids = networks.select("id").union(network_records.select("id")).distinct()
    return offenders(network_ids, latest).select(
        *STATION_KEY, "field", "raw_value", "load_date"
    )


def gate_by_load(
    networks: DataFrame,
    stations: DataFrame,
    network_records: DataFrame,
    station_records: DataFrame,
) -> DataFrame:
    """Return the quality gate's counts after each load and whether the gate would have passed.

    To avoid rebuilding the tables for each day, compute each row's delta from the row it overwrites
    and take a running total by load date. A null date marks rows that are already stored.
    """
    listing_dates = _get_network_listing_dates(networks, network_records)
    deltas = lookup_join(
        _compute_station_deltas(stations, station_records),
        listing_dates,
        ["network_id"],
        "left",
    )
    changes = [
        _apply_listing_dates(deltas),
        listing_dates.select(
            F.col("since").alias("load_date"), F.lit(1).alias("networks")
        ),
        # Include a row for every load, even if it changes nothing.
        network_records.select("load_date"),
        station_records.select("load_date"),
    ]
    measures = ("networks", "orphans", *_COUNTS)
    # An unpartitioned window is safe here because there is only one row per day.
    window = Window.orderBy("load_date")
    renting_passed, timestamp_passed = (
        F.col(f"{name}_present") == F.col(f"{name}_parsed") for name in GATED_FIELDS
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), changes)
        .groupBy("load_date")
        .agg(*sum_columns(*measures))
        .withColumns(
            {name: zero_if_null(F.sum(name).over(window)) for name in measures}
        )
        .filter(F.isnotnull("load_date"))
        .withColumn("passed", renting_passed & timestamp_passed)
    )


def _get_gated_value_history(
    stations: DataFrame, station_records: DataFrame
) -> DataFrame:
    """Return the raw gated fields of all stored rows (null `load_date`) and accepted records."""
    accepted = records.get_accepted_stations(station_records)
    history = accepted.unionByName(stations, allowMissingColumns=True)
    return select_gated_values(history, "load_date", "record_id")


def _get_network_listing_dates(
    networks: DataFrame, network_records: DataFrame
) -> DataFrame:
    """Return each network's first listing date as `since`, or null if it predates the backlog."""
    incoming = records.get_accepted_networks(network_records).select("id", "load_date")
    first_listed = F.when(F.every(F.isnotnull("load_date")), F.min("load_date"))
    return (
        incoming.unionByName(networks.select("id"), allowMissingColumns=True)
        .groupBy(F.col("id").alias("network_id"))
        .agg(first_listed.alias("since"), F.lit(True).alias("listed"))
    )


def _compute_station_deltas(
    stations: DataFrame, station_records: DataFrame
) -> DataFrame:
    """Compute the change in each of the gate's station counts per network and load."""
    indicators = {"stations": F.lit(1)}
    for name, parse in GATED_FIELDS.items():
        indicators[f"{name}_present"] = F.isnotnull(name).cast("int")
        indicators[f"{name}_parsed"] = parse(name).isNotNull().cast("int")
    history = _get_gated_value_history(stations, station_records).withColumns(
        indicators
    )
    window = Window.partitionBy(*STATION_KEY).orderBy("load_date")
    return (
        records.deduplicate_within_load(history)
        .withColumns(
            {name: F.col(name) - F.lag(name, 1, 0).over(window) for name in _COUNTS}
        )
        .groupBy("network_id", "load_date")
        .agg(*sum_columns(*_COUNTS))
    )


def _apply_listing_dates(deltas: DataFrame) -> DataFrame:
    """Count new stations as orphans when loaded, then reclassify them once the network is listed."""
    on_load = {"load_date": F.col("load_date"), "orphans": F.col("stations")}
    on_listing = {
        "load_date": F.greatest("load_date", "since"),
        "orphans": -F.col("stations"),
    }
    load_delta = F.struct(*alias_columns(on_load | dict.fromkeys(_COUNTS, F.lit(0))))
    listing_delta = F.when(
        F.col("listed"), F.struct(*alias_columns(on_listing), *_COUNTS)
    )
    return deltas.select(F.inline(F.array(load_delta, listing_delta)))
