"""Tests for history tables: reruns, incremental loads and recovery from partial failures."""

import pytest
from pyspark.sql import functions as F

from spokemart.plans.history import changes, queries, retirement, sql, versions
from spokemart.plans.ingest.records import apply_station_loads
from spokemart.schemas import DATED_STATIONS
from spokemart.sources.tables import read_table, read_tables
from spokemart.storage.tables import Table
from tests.odd_rows import march_date
from tests.support import assert_matches_sql, create_df, rows_of, write_tables


def test_incremental_history_matches_full_rebuild(spark, odd_dir, tmp_path):
    records = read_table(spark, odd_dir, "station_records")
    history = versions.history_table(spark, str(tmp_path))
    for day in (2, 3, 3, 5, 7, 2, 9):
        versions.merge_loads(
            history, records.filter(F.col("load_date") == march_date(day))
        )
    assert_matches_sql(history.read(), odd_dir, sql.STATION_VERSIONS)


def test_change_feed_rerun_overwrites_load_date_even_with_no_changes(spark, tmp_path):
    stations = create_df(
        spark, "stations", [{"network_id": "a", "station_id": "1", "bikes": 1}]
    )

    def make_records(*bikes_by_day):
        rows = [
            dict(
                record_id=day,
                load_date=march_date(day),
                network_id="a",
                id="1",
                bikes=bikes,
            )
            for day, bikes in bikes_by_day
        ]
        return create_df(spark, "station_records", rows)

    feed = changes.change_feed_table(spark, str(tmp_path))
    for _ in range(2):
        changes.write_change_feed(feed, stations, make_records((2, "5"), (3, "6")))
        assert rows_of(feed.read(), "load_date", "new_bikes") == [
            (march_date(2), 5),
            (march_date(3), 6),
        ]
    changes.write_change_feed(feed, stations, make_records((2, "1")))
    assert rows_of(feed.read(), "load_date", "new_bikes") == [(march_date(3), 6)]


def test_interrupted_retirement_recovers_without_data_loss(
    spark, odd_dir, tmp_path, monkeypatch
):
    existing_df, records = read_tables(spark, odd_dir, "stations", "station_records")
    stations, archive = (Table(spark, f"{tmp_path}/{n}", DATED_STATIONS) for n in "ab")
    stations.replace(apply_station_loads(existing_df, records))
    original_rows = rows_of(stations.read())

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stations, "update", raise_interrupted)
        retirement.retire_stations(stations, archive, records)
    retired_rows = rows_of(archive.read())
    assert retired_rows and rows_of(stations.read()) == original_rows

    for _ in range(2):
        retirement.retire_stations(stations, archive, records)
        assert rows_of(archive.read()) == retired_rows
        assert rows_of(stations.read().union(archive.read())) == original_rows


def test_reingested_station_is_removed_from_archive(spark, tmp_path):
    def run_retirement(*station_ids):
        rows = [
            (day, march_date(day), "a", station)
            for day, station in enumerate(station_ids, start=1)
        ]
        data_dir = write_tables(tmp_path / str(len(rows)), station_records=rows)
        archive = queries.retire_vanished_stations(
            spark, data_dir, str(tmp_path / "output")
        )
        return rows_of(archive, "station_id")

    for _ in range(2):
        assert run_retirement("seasonal", "steady", "steady", "steady") == [
            ("seasonal",)
        ]
    assert run_retirement("seasonal", "steady", "steady", "steady", "seasonal") == []
