"""Tests for building, validating, publishing and updating the mart."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokemart.plans.ingest.records import apply_network_loads, apply_station_loads
from spokemart.plans.mart import queries, updates
from spokemart.plans.mart.build import mart_rows
from spokemart.plans.mart.export import export
from spokemart.plans.quality.gate import GateFailed, enforce_checks, reconcile
from spokemart.schemas import MART
from spokemart.sources.tables import read_table, read_tables
from tests.support import (
    create_df,
    list_parquet_files,
    read_parquet_rows,
    rows_of,
    write_files,
)


def station(network_id, station_id, **values):
    return {"network_id": network_id, "station_id": station_id, **values}


def test_mart_adds_placeholders_for_empty_networks_and_drops_orphans(spark):
    networks = create_df(spark, "networks", [("a", " A "), ("b", "B"), ("c",)])
    stations = create_df(
        spark, "stations", [station("a", "1", name=" One "), station("x", "1")]
    )
    mart = mart_rows(networks, stations)
    assert mart.dtypes == list(MART.items())
    columns = (
        "network_id",
        "station_id",
        "network_station",
        "payment",
        "companies_count",
    )
    assert rows_of(mart, *columns) == [
        ("a", "1", "A/One", [], 0),
        ("b", None, "B", [], 0),
        ("c", None, "", [], 0),
    ]


@pytest.fixture(scope="module")
def clean(spark):
    """Return base tables and their mart, which pass the quality gate despite unparseable values."""
    invalid_extra = '{"renting": 1, "returning": "yes", "last_updated": "soon"}'
    stations = [
        station("a", "1", bikes=1, timestamp="2026-03-01", extra=invalid_extra),
        station("a", "2", extra='{"renting": null}'),
        station("orphan", "1", bikes=1, timestamp="", extra='{"renting": "yes"}'),
    ]
    tables = create_df(spark, "networks", [("a",), ("b",)]), create_df(
        spark, "stations", stations
    )
    return *tables, mart_rows(*tables)


def test_quality_gate_reports_orphans_without_failing(clean):
    checks = reconcile(*clean, clean[2])
    enforce_checks(checks)
    assert rows_of(checks, "check_name", "expected", "orphans") == [
        ("free_bikes", 1, 1),
        ("networks", 2, 0),
        ("renting", 1, 1),
        ("rows", 3, 0),
        ("stations", 2, 1),
        ("timestamp", 1, 1),
    ]


@pytest.mark.parametrize(
    ("lost", "failed"),
    [
        ("network_id = 'b'", ["networks", "rows"]),
        ("station_id = '2'", ["rows", "stations"]),
        (
            "station_id = '1'",
            ["free_bikes", "renting", "rows", "stations", "timestamp"],
        ),
    ],
)
def test_quality_gate_error_lists_all_failed_checks(clean, lost, failed):
    with pytest.raises(GateFailed, match=".*".join(failed)) as exc_info:
        enforce_checks(reconcile(*clean, clean[2].filter(f"({lost}) IS NOT TRUE")))
    assert exc_info.value.checks == failed


def test_malformed_extra_is_treated_as_null_in_source_and_mart(spark):
    # The JSON is deliberately malformed.
    extras = [
        f'{{"renting": true, "payment": [{token}], "ebikes": 3}}'
        for token in ("x", "NaN")
    ]
    stations = create_df(
        spark, "stations", [station("a", extra, extra=extra) for extra in extras]
    )
    networks = create_df(spark, "networks", [("a",)])
    mart = mart_rows(networks, stations)
    assert rows_of(mart, "renting", "payment", "ebikes") == [(None, [], None)] * 2
    enforce_checks(reconcile(networks, stations, mart, mart))


def test_export_writes_plain_parquet_and_replaces_previous_export(spark, tmp_path):
    export_dir = tmp_path / "handed over"
    timestamp = datetime(2026, 3, 1, 1, 2, 3, 456789)
    for rows in (
        [("a",), ("b",), ("c",)],
        [],
        [{"network_id": "", "timestamp": timestamp}],
    ):
        mart = create_df(spark, MART, rows).repartition(3)
        export(mart, str(export_dir))
        exported = pa.concat_tables(map(pq.read_table, export_dir.glob("*.parquet")))
        assert exported.column_names == list(MART) and rows_of(exported) == rows_of(
            mart
        )
    assert exported["timestamp"].type == pa.timestamp("us", "UTC")
    assert len(list(tmp_path.glob("handed over.superseded/*"))) == 2
    with pytest.raises(FileExistsError, match="no export"):
        export(mart, write_files(tmp_path / "other", {"notes.txt": "someone else's"}))


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_incremental_update_matches_full_rebuild(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    queries.incremental_mart_update(spark, data_dir, str(tmp_path))
    rebuilt = mart_rows(
        apply_network_loads(
            *read_tables(spark, data_dir, "networks", "network_records")
        ),
        apply_station_loads(
            *read_tables(spark, data_dir, "stations", "station_records")
        ),
    )
    mart = updates.mart_by_network(spark, f"{tmp_path}/mart_by_network")
    assert rows_of(mart.read()) == rows_of(rebuilt)


def test_update_reads_only_affected_bucket_and_writes_only_changed_row(spark, tmp_path):
    names = [str(i) for i in range(60)]
    networks = create_df(spark, "networks", zip(names))
    stations = create_df(
        spark, "stations", [station(name, key) for name in names for key in "ab"]
    )
    mart = updates.mart_by_network(spark, str(tmp_path), buckets=8)
    mart.replace(mart_rows(networks, stations))
    old_files, (bucket,) = list_parquet_files(tmp_path), mart.parts_of(
        stations.filter("network_id = '7'")
    )
    for file in old_files:
        if file.parent.name != f"part={bucket}":
            file.write_text("corrupted on purpose, so that reading it would fail")

    day = date(2026, 3, 2)
    network_batch = create_df(
        spark, "network_records", [(n, day, name) for n, name in enumerate(names)]
    )
    station_batch = create_df(
        spark, "station_records", [(1, day, "7", "a", "Named"), (2, day, "8", "a")]
    )
    changes = updates.apply_backlog(
        mart, networks, stations, network_batch, station_batch
    )
    assert rows_of(changes, "network_id", "station_id", "action") == [
        ("7", "a", "update")
    ]
    assert [
        row["station_name"]
        for row in read_parquet_rows(list_parquet_files(tmp_path) - old_files)
    ] == ["Named"]


def test_country_partitions_are_pruned_on_read_and_removed_when_empty(
    spark, odd_dir, tmp_path
):
    queries.mart_country_folders(spark, odd_dir, str(tmp_path))
    mart = updates.mart_by_country(spark, f"{tmp_path}/mart_by_country")
    networks = apply_network_loads(
        *read_tables(spark, odd_dir, "networks", "network_records")
    )
    rebuilt = mart_rows(networks, read_table(spark, odd_dir, "stations"))
    assert rows_of(mart.read()) == rows_of(rebuilt)
    assert not list(tmp_path.glob("**/part=XZ-*"))

    filtered_df = updates.read_countries(mart, ["xa", "", "no such country"])
    assert set(rows_of(filtered_df, "country")) == {("xa",), ("",)}
    assert len({Path(file).parent for file in filtered_df.inputFiles()}) == 2
