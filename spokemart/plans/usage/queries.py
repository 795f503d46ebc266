"""Entry points for the time-series usage queries.

Most use *readings*: polls deduplicated by station and report time, so duplicate deliveries and
arrival order do not affect the results. Days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokemart.plans.usage import sketches, timelines
from spokemart.sources.tables import read_table, read_tables
from spokemart.storage.scratch import resolve_output_folder


def polls_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the station's name and capacity from the daily loads.

    Later loads are never matched. Readings with no preceding load are kept, with nulls.
    """
    return timelines.join_readings_as_of_load(
        *read_tables(spark, data_dir, "station_polls", "station_records")
    )


def daily_station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily demand per station from changes in its bike count.

    Feeds report no trips, so decreases count as bikes `taken` and increases as bikes `returned`.
    Changes across gaps of over three hours are excluded, as are negative and depot-sized counts.
    """
    return timelines.compute_daily_turnover(
        read_table(spark, data_dir, "station_polls")
    )


def network_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each network's stations were empty or full each day.

    A reading is valid until the station's next reading, for at most two hours.
    """
    return timelines.compute_service_levels(
        read_table(spark, data_dir, "station_polls")
    )


def hourly_status_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's status hourly, forward-filling readings under six hours old."""
    return timelines.forward_fill_hourly_status(
        read_table(spark, data_dir, "station_polls")
    )


def counter_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bike counts that differ by more than 50 from the station's trailing 24-hour median.

    This detects anomalies below the fixed depot threshold without flagging stable depots.
    """
    return timelines.detect_counter_spikes(read_table(spark, data_dir, "station_polls"))


def approx_active_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per country and load, then estimate distinct stations from the sketches.

    Sketches can later be merged over any range of loads; see `sketches.estimate_distinct_stations`.
    """
    table = sketches.sketch_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/station_sketches"
    )
    sketches.write_station_sketches(
        table, *read_tables(spark, data_dir, "station_records", "networks")
    )
    return sketches.active_stations(table.read())


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of station fill, as a percentage of docks, per country and day."""
    return sketches.estimate_fill_quantiles(
        *read_tables(spark, data_dir, "station_polls", "networks")
    )


def approx_heavy_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the networks with at least 2% of a day's live traffic, and their message counts."""
    return sketches.find_heavy_hitter_networks(
        read_table(spark, data_dir, "station_polls")
    )
