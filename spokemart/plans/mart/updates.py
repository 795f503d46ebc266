"""Incremental updates to a stored mart.

Changes are computed per network, since a network's rows depend only on its directory entry and its
stations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokemart.operators.joins import diff_tables, lookup_join
from spokemart.operators.ranking import upsert
from spokemart.plans.ingest.records import apply_network_loads, apply_station_loads
from spokemart.plans.mart.build import transform_networks, mart_rows
from spokemart.schemas import MART, STATION_KEY, STATIONS
from spokemart.storage.keyed import KeyedTable, filter_by_scope
from spokemart.storage.scratch import materialize
from spokemart.storage.tables import Table

# Readable partition names that keep null, '' and case variants distinct on any file system.
COUNTRY_FOLDER = "coalesce(left(regexp_replace(country, '[^A-Za-z0-9]', ''), 16) || '-' || md5(country), 'none')"


def mart_by_network(
    spark: SparkSession, path: str, buckets: int | None = None
) -> KeyedTable:
    """Return a mart bucketed by network hash. More buckets reduce reads for small updates."""
    return KeyedTable.bucketed(
        spark, path, MART, "network_id", buckets, keys=STATION_KEY
    )


def mart_by_country(spark: SparkSession, path: str) -> Table:
    """Return a mart partitioned by country."""
    return Table(spark, path, MART, part_by=COUNTRY_FOLDER)


def read_countries(mart: Table, countries: Sequence[str]) -> DataFrame:
    """Read only the partitions for `countries` from a `mart_by_country` table."""
    names = F.lit(list(countries)).cast("array<string>")
    return mart.read(
        mart.parts_of(mart.spark.range(1).select(F.explode(names).alias("country")))
    )


def find_changed_networks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the IDs of networks whose mart columns differ between two directory snapshots."""
    changed = diff_tables(
        transform_networks(old), transform_networks(new), ["network_id"]
    )
    return changed.select("network_id")


def apply_backlog(
    mart: KeyedTable,
    networks: DataFrame,
    stations: DataFrame,
    network_records: DataFrame,
    station_records: DataFrame,
) -> DataFrame:
    """Apply a backlog of loads to the `mart_by_network` built from these tables, in one commit.

    The records identify which networks may have changed. Only those that did are recomputed, only
    their buckets are read, and only changed rows are written. Returns the change set: the key, an
    `action` (`insert`, `update` or `delete`) and the `old` and `new` rows as structs.
    """
    incoming_networks = materialize(
        apply_network_loads(networks.limit(0), network_records).drop("last_load")
    )
    incoming_stations = materialize(
        apply_station_loads(stations.limit(0), station_records)
    )
    existing = filter_by_scope(stations, incoming_stations.select("network_id"))
    stale_ids = find_changed_networks(
        filter_by_scope(networks, incoming_networks.select("id")), incoming_networks
    ).union(
        lookup_join(incoming_stations, existing, list(STATIONS), "left_anti").select(
            "network_id"
        )
    )
    stale_ids = materialize(stale_ids.distinct())

    version = mart.version()
    partitions = mart.parts_of(stale_ids)
    new_stations = upsert(
        filter_by_scope(stations, stale_ids),
        filter_by_scope(incoming_stations, stale_ids),
        STATION_KEY,
    )
    new_networks = upsert(networks, incoming_networks, ["id"])
    changes = _compute_changes(
        mart.read(partitions, version), stale_ids, new_networks, new_stations
    )
    mart.apply(changes, partitions, version)
    return changes


def rebuild_networks(
    mart: Table, stale_ids: DataFrame, networks: DataFrame, stations: DataFrame
) -> None:
    """Recompute the networks in `stale_ids` and rewrite the affected partitions in one commit."""
    stale_ids = materialize(stale_ids.select("network_id").distinct())
    changes = _compute_changes(
        mart.read(), stale_ids, networks, filter_by_scope(stations, stale_ids)
    )
    before = changes.filter(F.col("action") != "insert").select("old.*")
    after = changes.filter(F.col("action") != "delete").select("new.*")
    mart.update(
        lambda df: lookup_join(df, before, STATION_KEY, "left_anti").unionByName(after),
        mart.parts_of(before.unionByName(after)),
    )


def _compute_changes(
    mart: DataFrame,
    stale_ids: DataFrame,
    networks: DataFrame,
    stale_stations: DataFrame,
) -> DataFrame:
    rebuilt = mart_rows(
        networks.join(stale_ids.toDF("id"), "id", "left_semi"), stale_stations
    )
    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    changed = diff_tables(filter_by_scope(mart, stale_ids), rebuilt, STATION_KEY)
    return materialize(changed.withColumn("action", action))
