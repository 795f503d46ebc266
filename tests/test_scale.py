"""Test optimizations for large and skewed data by inspecting Spark's executed plans."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from spokemart.operators.joins import lookup_join
from spokemart.operators.series import assign_time_slices
from spokemart.plans.dashboard import board, cards
from spokemart.plans.dashboard import queries as dashboard
from spokemart.plans.dashboard.totals import aggregate_mart
from spokemart.plans.ingest import files, records
from spokemart.plans.mart.build import mart_rows
from spokemart.plans.refresh.daily import DailyRun, RunSettings
from spokemart.plans.usage.readings import readings
from spokemart.sources.snapshots import Snapshot
from spokemart.sources.tables import read_table, read_tables
from spokemart.storage.scratch import materialize
from tests.support import (
    get_final_plan,
    create_df,
    write_files,
)

ROW_COUNT = 60_000


@pytest.fixture
def large_cluster(configure):
    """Lower Spark's thresholds so that thousands of rows are planned like terabytes of data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed base tables in which one network has a third of the stations."""
    networks = create_df(spark, "networks", [(str(i),) for i in range(3_000)])
    keys_df = spark.range(ROW_COUNT, numPartitions=12).selectExpr(
        "string(IF(id % 3 = 0, 0, id % 2500)) AS network_id",
        "md5(string(id)) AS station_id",
    )
    stations = create_df(spark, "stations", []).unionByName(
        keys_df, allowMissingColumns=True
    )
    return materialize(networks), materialize(stations)


def get_max_partition_rows(df) -> int:
    return max(
        df.rdd.mapPartitions(lambda partition: [sum(1 for _ in partition)]).collect()
    )


def get_scanned_columns(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return {name for scan in scans for name in re.findall(r"(\w+)#", scan)}


def test_mart_splits_skewed_network_across_tasks(large_cluster, lopsided):
    mart = mart_rows(*lopsided)
    assert mart.count() == ROW_COUNT + 500
    assert get_max_partition_rows(mart) < ROW_COUNT / 10


def test_lookup_join_splits_hot_key_despite_aggregation_on_join_key(
    large_cluster, lopsided
):
    _, stations = lopsided
    counts_df = stations.groupBy("network_id").count()
    assert (
        get_max_partition_rows(stations.join(counts_df, "network_id")) >= ROW_COUNT / 3
    )
    assert (
        get_max_partition_rows(lookup_join(stations, counts_df, ["network_id"]))
        < ROW_COUNT / 10
    )


def make_daily_run(warehouse, folder, stations) -> DailyRun:
    snapshot_files = {
        "networks.json": {"networks": [{"id": "0"}]},
        "stations_output/stations_0.json": {"stations": stations},
    }
    snapshot = Snapshot(date(2026, 3, 1), write_files(folder, snapshot_files))
    return DailyRun(warehouse, snapshot, RunSettings(retries=0))


def test_duplicates_are_dropped_before_shuffle(spark, tiny_dir):
    stations_plan = get_final_plan(
        records.kept_stations(read_table(spark, tiny_dir, "station_records"))
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", stations_plan)
    readings_plan = get_final_plan(
        readings(read_table(spark, tiny_dir, "station_polls"))
    )
    assert re.search(r"Exchange .*\n.*HashAggregate.*partial_min_by", readings_plan)
    assert "Sort" not in readings_plan


def test_high_volume_series_is_split_into_time_slices(spark):
    series_df = spark.range(ROW_COUNT).select(
        F.timestamp_seconds(F.col("id") * 60).alias("at")
    )
    sliced_df = assign_time_slices(series_df, "at", back_s=3 * 3600)
    assert sliced_df.filter("own").count() == ROW_COUNT
    assert sliced_df.groupBy("slice").count().agg(F.max("count")).first()[0] == 27 * 60


def test_large_file_records_are_parsed_in_parallel(spark, large_cluster):
    body = (
        '{"stations": [' + ",".join(f'{{"id": {i}}}' for i in range(ROW_COUNT)) + "]}"
    )
    exploded_df = files.explode_stations(
        create_df(spark, "station_files", [(None, "a.json", body)])
    )
    assert exploded_df.select("station_id").distinct().count() == ROW_COUNT
    assert get_max_partition_rows(exploded_df) < ROW_COUNT / 10


@pytest.mark.parametrize(
    ("card", "columns"),
    [
        (dashboard.total_networks, set()),
        (dashboard.top_countries, {"id", "location", "network_id", "station_id"}),
        (dashboard.bikes_and_docks, {"id", "network_id", "bikes", "free"}),
        (dashboard.payment_by_city, {"id", "location", "network_id", "extra"}),
    ],
)
def test_card_scans_only_required_columns(spark, tiny_dir, card, columns):
    assert get_scanned_columns(get_final_plan(card(spark, tiny_dir))) == columns


def test_cards_aggregate_stations_before_join(spark, tiny_dir, large_cluster):
    plan = get_final_plan(dashboard.top_countries(spark, tiny_dir))
    assert "partial_count(station_id" in plan[plan.index("SortMergeJoin") :]


def test_country_filter_is_pushed_down_to_materialized_mart_scan(spark, tiny_dir):
    mart = materialize(mart_rows(*read_tables(spark, tiny_dir, "networks", "stations")))
    card = cards.total_stations(
        aggregate_mart(cards.filter_by_countries(mart, ["XA", "XB"]))
    )
    assert "PushedFilters: [In(country, [XA,XB])]" in get_final_plan(card)


@pytest.mark.parametrize(
    "card", [dashboard.payment_by_city, dashboard.ebikes_by_country]
)
def test_card_filters_stations_by_country_before_parsing_and_aggregating(
    spark, tiny_dir, card
):
    plan = get_final_plan(card(spark, tiny_dir, ["XA"]))
    plan_pattern = (
        r"keys=\[network_id.*partial_[^\0]*from_json.*extra#[^\0]*Join .*LeftSemi"
    )
    assert re.search(plan_pattern, plan)
    assert not re.search(r"LeftSemi[^\0]*from_json.*extra#", plan)


def test_dashboard_refresh_reuses_one_materialized_mart_for_all_cards(
    spark, tiny_dir, monkeypatch
):
    original_answer_cards = board.answer_cards
    marts = []
    monkeypatch.setattr(
        board,
        "answer_cards",
        lambda mart: marts.append(mart) or original_answer_cards(mart),
    )
    dashboard.dashboard_refresh(spark, tiny_dir, ["XA"])
    (mart,) = marts
    (folder,) = {file.rpartition("/")[0] for file in mart.inputFiles()}
    assert "dashboard_mart" in folder and {row.country for row in mart.collect()} == {
        "XA"
    }
