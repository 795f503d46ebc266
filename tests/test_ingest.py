"""Tests for ingesting snapshot folders and record backlogs. The corrupt files are synthetic."""

from datetime import date

import pytest

from spokemart.plans.ingest import queries, records
from spokemart.plans.ingest.files import list_station_records, triage_station_files
from spokemart.sources import snapshots
from spokemart.sources.tables import read_table, read_tables
from tests.support import create_df, rows_of, write_files

DAY = date(2026, 3, 9)


@pytest.fixture
def snapshot(tmp_path):
    return lambda files, name="data": snapshots.Snapshot(
        DAY, write_files(tmp_path / name, files)
    )


def test_preserves_original_numeric_literals(spark):
    extra = '{"a":1e999,"b":[0.1234567890123456789,"1.50"],"c":12345678.5}'
    body = f'{{"stations": [{{"id": 0.0005, "timestamp": 1772322110.1234569, "extra": {extra}}}]}}'
    result = list_station_records(
        create_df(spark, "station_files", [(DAY, "a.json", body)])
    )
    assert rows_of(result, "id", "timestamp", "extra") == [
        ("0.0005", "1772322110.1234569", extra)
    ]


def test_nonstandard_json_is_classified_as_corrupt(spark, snapshot):
    bodies = [
        b'{"stations": [{"name": "\xff"}]}',
        "{'stations': []}",
        '{"stations": [{"bikes": NaN}]}',
        '{"stations": [{"id": 1,}, {"id": 2}]}',
        '{"stations": [{"name": "raw\ttab"}]}',
        '{"stations": [{"id": 1}]}, "more": 1',
        '{"stations": [{"id": 1}]}]',
    ]
    files = {f"stations_output/{i}.json": body for i, body in enumerate(bodies)}
    result = triage_station_files(
        snapshots.read_station_files(spark, [snapshot(files)])
    )
    assert rows_of(result, "status", "records") == [("corrupt", 0)] * len(bodies)


def test_archived_files_with_special_names_round_trip(spark, tmp_path):
    names = ["a+b %2F.json", "[x]{y}*?.json", "é🚲.gz", "a:b.json"]
    names += ["_hidden.json", ".json", "_a=b", "_metadata", "x._COPYING_"]
    archive = [(DAY, name, f"body of {name}\n") for name in names]
    archive += [
        (DAY, "empty", ""),
        (DAY, "_empty", ""),
        (date(2026, 3, 10), "empty", " "),
    ]
    root = str(tmp_path / "with space")
    files = create_df(spark, "station_files", archive)
    snapshots.restore_archive(files, root, snapshots.STATIONS_FOLDER)
    restored = snapshots.read_station_files(
        spark, snapshots.find_snapshots(spark, root)
    )
    assert sorted(rows_of(restored)) == sorted(archive)


@pytest.mark.parametrize(
    ("apply", "tables"),
    [
        (records.apply_network_loads, ("networks", "network_records")),
        (records.apply_station_loads, ("stations", "station_records")),
    ],
)
def test_backlog_upsert_is_incremental_and_idempotent(spark, tiny_dir, apply, tables):
    existing_df, backlog = read_tables(spark, tiny_dir, *tables)
    full_df = apply(existing_df, backlog)
    partial_df = apply(existing_df, backlog.filter("load_date <= '2026-03-04'"))
    assert rows_of(
        apply(partial_df, backlog.filter("load_date > '2026-03-04'"))
    ) == rows_of(full_df)
    assert rows_of(apply(full_df, backlog.repartition(5))) == rows_of(full_df)


def test_rejected_records_are_reported_with_raw_values(spark, odd_dir, tmp_path):
    deduplicated_df = queries.dedup_stations(spark, odd_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/reports/rejected-*")
    assert rows_of(rejected_df, "bikes") == [("",), ("Infinity",), ("n/a",), (None,)]
    num_valid = deduplicated_df.selectExpr("sum(copies)").first()[0]
    assert (
        num_valid + rejected_df.count()
        == read_table(spark, odd_dir, "station_records").count()
    )
