"""Entry points for the mart. Each stores its tables under `output_dir`."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokemart.plans.dashboard import board
from spokemart.plans.ingest.records import apply_network_loads, apply_station_loads
from spokemart.plans.mart import passing, updates
from spokemart.plans.mart.build import mart_rows, write_mart
from spokemart.plans.mart.export import export
from spokemart.plans.quality.gate import GateFailed, enforce_checks, reconcile
from spokemart.schemas import STATION_KEY
from spokemart.session import run_concurrently
from spokemart.sources.tables import read_tables
from spokemart.storage.scratch import materialize, resolve_output_folder
from spokemart.storage.tables import Table

log = logging.getLogger(__name__)


def export_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the mart before and after the backlog, then read it back as an external consumer would.

    Both exports go to `export` in `output_dir`, which holds only the latest one as plain Parquet.
    """
    export_path = f"{resolve_output_folder(spark, output_dir)}/export"
    export(
        mart_rows(*read_tables(spark, data_dir, "networks", "stations")), export_path
    )
    export(mart_rows(*_read_updated_tables(spark, data_dir)), export_path)
    return spark.read.parquet(export_path, pathGlobFilter="*.parquet")


def incremental_mart_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the backlog to a stored mart, rebuilding only changed networks, and return the changes.

    The updated mart matches a full rebuild. Changed rows show their new values and deleted rows
    their old ones. For example, a marker row is deleted when its network gets its first station.
    """
    base_tables = read_tables(spark, data_dir, "networks", "stations")
    backlog = read_tables(spark, data_dir, "network_records", "station_records")
    mart = updates.mart_by_network(
        spark, f"{resolve_output_folder(spark, output_dir)}/mart_by_network"
    )
    mart.create_if_absent(mart_rows(*base_tables))
    is_deleted = F.col("action") == "delete"
    old = F.col("old")
    new = F.col("new")
    output_columns = [
        F.when(is_deleted, old[name]).otherwise(new[name]).alias(name)
        for name in ("network_station", "country", "free_bikes")
    ]
    return updates.apply_backlog(mart, *base_tables, *backlog).select(
        *STATION_KEY, "action", *output_columns
    )


def mart_country_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the mart by country, apply the directory backlog, and report the rewritten partitions.

    Partitioning lets a filtered dashboard card skip other countries; see `updates.read_countries`.
    """
    old_networks, stations, backlog = read_tables(
        spark, data_dir, "networks", "stations", "network_records"
    )
    mart = updates.mart_by_country(
        spark, f"{resolve_output_folder(spark, output_dir)}/mart_by_country"
    )
    _, networks = run_concurrently(
        spark,
        lambda: mart.create_if_absent(mart_rows(old_networks, stations)),
        lambda: materialize(apply_network_loads(old_networks, backlog)),
    )
    old_folders = mart.folders()
    changed_networks = updates.find_changed_networks(old_networks, networks)
    updates.rebuild_networks(mart, changed_networks, networks, stations)
    mart.prune()

    rewritten = [
        partition
        for partition, folder in mart.folders().items()
        if folder != old_folders.get(partition)
    ]
    return (
        mart.read()
        .groupBy("country")
        .agg(
            F.count_distinct("network_id").alias("networks"),
            F.count("station_id").alias("stations"),
            F.count("*").alias("mart_rows"),
        )
        .withColumn("rewritten", F.expr(updates.COUNTRY_FOLDER).isin(rewritten))
    )


def _read_updated_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        apply_network_loads(
            *read_tables(spark, data_dir, "networks", "network_records")
        ),
        apply_station_loads(
            *read_tables(spark, data_dir, "stations", "station_records")
        ),
    )


def _build_marts_before_and_after(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: materialize(
            mart_rows(*read_tables(spark, data_dir, "networks", "stations"))
        ),
        lambda: materialize(mart_rows(*_read_updated_tables(spark, data_dir))),
    )


def _summarize_mart(mart: DataFrame, role: str) -> DataFrame:
    return mart.agg(
        F.lit(role).alias("role"),
        F.count("*").alias("mart_rows"),
        F.count_distinct("network_id").alias("networks"),
        F.count("station_id").alias("stations"),
        F.count_if(F.isnull("station_id")).alias("markers"),
        F.sum("free_bikes").alias("free_bikes"),
    )


def _summarize_by_network(mart: DataFrame, stage: str) -> DataFrame:
    return mart.groupBy(F.lit(stage).alias("stage"), "network_id", "network_name").agg(
        F.count("station_id").alias("stations"), F.sum("free_bikes").alias("free_bikes")
    )
