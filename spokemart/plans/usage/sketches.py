"""Counts and quantiles from compact summaries that can be merged across tasks and days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokemart.functions.numbers import percent
from spokemart.functions.times import utc_day
from spokemart.operators.joins import lookup_join
from spokemart.operators.ranking import top_n_per_key
from spokemart.plans.ingest.records import conform_stations
from spokemart.plans.mart.build import get_network_countries
from spokemart.plans.usage.readings import get_fill_readings
from spokemart.schemas import STATION_KEY
from spokemart.storage.tables import Table

SKETCH_SCHEMA = {
    "country": "string",
    "load_date": "date",
    "records": "bigint",
    "sketch": "binary",
}
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error within each group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the sketch table, partitioned by load date."""
    return Table(spark, path, SKETCH_SCHEMA, part_by="load_date")


def write_station_sketches(
    table: Table, station_records: DataFrame, networks: DataFrame
) -> None:
    """Write an HLL sketch of stations per country and load, overwriting those loads' partitions."""
    hashed = conform_stations(station_records).withColumn(
        "station", F.xxhash64(*STATION_KEY)
    )
    sketch = F.hll_sketch_agg("station", _SKETCH_BITS)
    sketches = (
        lookup_join(hashed, get_network_countries(networks), ["network_id"])
        .groupBy("country", "load_date")
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
    )
    table.replace(sketches, table.parts_of(station_records))


def active_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations per country, both per load and cumulatively."""
    cumulative = F.hll_union_agg("sketch").over(
        Window.partitionBy("country").orderBy("load_date")
    )
    return sketches.select(
        "country",
        "load_date",
        "records",
        _estimate_cardinality(F.col("sketch")).alias("stations"),
        _estimate_cardinality(cumulative).alias("stations_to_date"),
    )


def estimate_distinct_stations(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct stations per country over an inclusive range of load dates."""
    by_country = sketches.filter(
        F.col("load_date").between(start_date, end_date)
    ).groupBy("country")
    return by_country.agg(
        _estimate_cardinality(F.hll_union_agg("sketch")).alias("stations")
    )


def estimate_fill_quantiles(polls: DataFrame, networks: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of station fill per country and UTC day."""
    fill_pct = percent("free_bikes", "docks")
    estimates = F.percentile_approx(
        fill_pct, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
    return (
        lookup_join(
            get_fill_readings(polls), get_network_countries(networks), ["network_id"]
        )
        .groupBy("country", utc_day("reported_at").alias("day"))
        .agg(F.count("*").alias("readings"), *quantiles)
    )


def find_heavy_hitter_networks(polls: DataFrame, min_percent: int = 2) -> DataFrame:
    """Find networks that sent at least `min_percent` of a UTC day's messages, including duplicates.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    Each day's total is computed in the same pass, as a subtotal with a null `network_id`.
    """
    counts = (
        polls.groupBy(utc_day("received_at").alias("day"), "network_id")
        .count()
        .groupingSets([["day", "network_id"], ["day"]], "day", "network_id")
        .agg(F.sum("count").alias("messages"))
    )
    # At most 100 / min_percent networks can qualify. Add one for the subtotal, which ranks first.
    top_n = 100 // min_percent + 1
    is_heavy_hitter = F.col("messages") * 100 >= F.col("day_messages") * min_percent
    return (
        top_n_per_key(counts, ["day"], [F.desc("messages"), "network_id"], top_n)
        .withColumn("day_messages", F.max("messages").over(Window.partitionBy("day")))
        .filter(F.isnotnull("network_id") & is_heavy_hitter)
        .drop("place")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, as unmerged sketches depend on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
