"""Test that streaming results are unaffected by out-of-order batches, restarts and a crash."""

import os
import random
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokemart.schemas import POLLS
from spokemart.sources import snapshots
from spokemart.sources.tables import stream_table
from spokemart.storage.tables import Table
from spokemart.streaming import queries, sql
from spokemart.streaming.files import CurrentStations
from spokemart.streaming.polls import CleanReadings
from spokemart.streaming.runs import EmptySpells, ReportingSessions
from tests import odd_rows
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    create_df,
    list_parquet_files,
    read_parquet_rows,
    rows_of,
    collect_stage_metrics,
    write_files,
    write_tables,
)

STREAMED_TABLES = ("station_polls", "station_records")
POLL_STREAMS = (
    "stream_dedup_polls",
    "stream_latest_status",
    "stream_country_availability",
    "stream_feed_health",
    "stream_empty_spells",
    "stream_reporting_sessions",
    "stream_snapshot_crosscheck",
)


@pytest.fixture(scope="module")
def whole_dir(tiny_dir, odd_dir, tmp_path_factory):
    """Return a data directory combining the smallest sample with the edge-case rows."""
    tables = {}
    id_columns = {
        "networks": None,
        "station_polls": "poll_id",
        "station_records": "record_id",
    }
    for name, key in id_columns.items():
        sample = pq.read_table(f"{tiny_dir}/{name}.parquet").to_pylist()
        edge_cases = pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
        tables[name] = edge_cases + [
            row | {key: row[key] + 1000} if key else row for row in sample
        ]
    return write_tables(tmp_path_factory.mktemp("whole"), **tables)


def deliver_batch(whole_dir: str, landing_dir: Path, batch_index: int) -> None:
    """Add a random third of each streamed table to the landing folder."""
    for name in STREAMED_TABLES:
        table = pq.read_table(f"{whole_dir}/{name}.parquet")
        indices = random.Random(7).sample(range(len(table)), len(table))
        folder = landing_dir / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(indices[batch_index::3]), folder / f"{batch_index}.parquet"
        )
        # Backdate each file's modification time to a year before that of the previous batch.
        mtime = datetime(2026 - batch_index, 1, 1).timestamp()
        os.utime(folder / f"{batch_index}.parquet", (mtime, mtime))
    pq.write_table(
        pq.read_table(f"{whole_dir}/networks.parquet"), landing_dir / "networks.parquet"
    )


def run_for_each_stream(
    scenario: Callable[[str, Path], object], folder: Path
) -> dict[str, Future]:
    """Run a scenario for all streams concurrently, since a single stream leaves most cores idle."""
    with ThreadPoolExecutor(len(POLL_STREAMS)) as pool:
        return {
            name: pool.submit(scenario, name, folder / name) for name in POLL_STREAMS
        }


@pytest.fixture(scope="module")
def after_a_crash(spark, whole_dir, tmp_path_factory):
    original_write, failing_folders = Table._write, []

    def write_and_crash(table, *args, **kwargs):
        version = original_write(table, *args, **kwargs)
        if any(folder in table._folder.path for folder in failing_folders.copy()):
            raise OSError("crashed after the batch's first commit")
        return version

    def run_scenario(name, folder):
        def run_stream():
            return getattr(queries, name)(
                spark, str(folder / "landing"), str(folder / "output")
            )

        deliver_batch(whole_dir, folder / "landing", 0)
        run_stream()
        deliver_batch(whole_dir, folder / "landing", 1)
        failing_folders.append(str(folder))
        with pytest.raises(StreamingQueryException):
            run_stream()
        failing_folders.remove(str(folder))
        deliver_batch(whole_dir, folder / "landing", 2)
        return run_stream()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_and_crash)
        return run_for_each_stream(run_scenario, tmp_path_factory.mktemp("crashed"))


@pytest.mark.parametrize("name", POLL_STREAMS)
def test_stream_matches_sql_after_out_of_order_batches_and_crash(
    after_a_crash, whole_dir, name
):
    assert_matches_sql(
        after_a_crash[name].result(), whole_dir, getattr(sql, name.upper())
    )


def test_null_timestamp_polls_are_quarantined_once_and_batch_writes_only_affected_days(
    spark, odd_dir, tmp_path
):
    job = CleanReadings(spark, str(tmp_path))
    files_before = set(
        job.catch_up(stream_table(spark, odd_dir, "station_polls")).inputFiles()
    )
    assert rows_of(job.quarantine.read(), "station_id") == [("1",), ("silent",)]

    late_poll = pq.read_table(f"{odd_dir}/station_polls.parquet").to_pylist()[1] | {
        "station_id": "new"
    }
    job.apply(create_df(spark, "station_polls", [late_poll]))
    assert len(set(job.result().inputFiles()) - files_before) == 1 < len(files_before)
    rows_before_compaction = rows_of(job.result())
    job.compact()
    assert rows_of(job.result()) == rows_before_compaction
    assert len(CleanReadings(spark, str(tmp_path)).unused_folders()) == 2


def test_batch_is_split_without_sort_and_quarantine_reads_only_invalid_rows(
    spark, tmp_path
):
    timestamp, num_polls = datetime(2026, 3, 2), 5_000
    polls = [
        (n, "a", str(n), timestamp if n % 100 else None, timestamp)
        for n in range(num_polls)
    ]
    job = CleanReadings(spark, str(tmp_path))
    batch_df = create_df(spark, "station_polls", polls)
    write_stage, *merge_stages = collect_stage_metrics(
        spark, lambda: job.apply(batch_df)
    )
    assert (write_stage.outputRecords(), write_stage.peakExecutionMemory()) == (
        num_polls,
        0,
    )
    # Each staged poll is read twice: once to find its day partition and once to merge it.
    assert sum(stage.inputRecords() for stage in merge_stages) == 2 * num_polls
    assert (job.result().count(), job.quarantine.read().count()) == (4_950, 50)


def test_handles_empty_replayed_all_valid_and_all_invalid_batches(spark, tmp_path):
    ts = datetime(2026, 3, 2)
    valid_polls = [
        (2, "a", "1", ts, ts, 7),
        (1, "a", "1", ts, ts),
        (3, None, None, ts, None),
    ]
    invalid_polls = [(4, "a", "1", None, ts), (5, None, None, None, ts)]
    job = CleanReadings(spark, str(tmp_path))
    for polls in (
        [],
        invalid_polls * 2,
        valid_polls * 2,
        [],
        valid_polls + invalid_polls,
    ):
        job.apply(create_df(spark, "station_polls", polls))
    assert job.result().columns == job.quarantine.read().columns == list(POLLS)
    assert rows_of(job.result(), "poll_id", "free_bikes") == [(1, None), (3, None)]
    assert rows_of(job.quarantine.read(), "poll_id") == [(4,), (5,)]


@pytest.fixture(scope="module")
def written_for_three_polls(spark, tmp_path_factory):
    """Collect rows each stream writes for one station's three late polls, given 12 days of data."""

    def make_poll(poll_id, network_id, station_id, hour):
        timestamp = datetime(2026, 3, 2) + timedelta(hours=hour)
        return poll_id, network_id, station_id, timestamp, timestamp, int(hour) // 5 % 2

    def run_scenario(name, folder):
        def ingest_polls(polls):
            pq.write_table(
                create_arrow_table(POLLS, polls), landing_dir / f"{len(polls)}.parquet"
            )
            getattr(queries, name)(spark, str(folder / "in"), str(folder / "out"))
            return list_parquet_files(folder / "out")

        record = {
            "record_id": 1,
            "network_id": "a",
            "id": "1",
            "timestamp": "2026-03-03 16:10:00",
        }
        write_tables(folder / "in", networks=zip("abc"), station_records=[record])
        landing_dir = folder / "in/station_polls.parquet"
        landing_dir.unlink()
        landing_dir.mkdir()
        history_keys = product("abc", "12345", range(12 * 24))
        files_before = ingest_polls(
            [make_poll(i, *keys) for i, keys in enumerate(history_keys)]
        )
        late_polls = [make_poll(-hour, "a", "1", hour + 0.5) for hour in (40, 250, 280)]
        return read_parquet_rows(ingest_polls(late_polls) - files_before)

    return run_for_each_stream(run_scenario, tmp_path_factory.mktemp("small"))


@pytest.mark.parametrize("name", POLL_STREAMS)
def test_small_batch_writes_only_affected_stations(written_for_three_polls, name):
    written_rows = written_for_three_polls[name].result()
    station_keys = {
        (row.get("network_id", "a"), row.get("station_id", "1")) for row in written_rows
    }
    assert station_keys == {("a", "1")} and len(written_rows) <= 15


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        (EmptySpells, sql.STREAM_EMPTY_SPELLS),
        (ReportingSessions, sql.STREAM_REPORTING_SESSIONS),
    ],
    ids=["spells", "sessions"],
)
def test_late_rows_correct_runs_that_span_three_blocks(
    spark, tmp_path, job_class, statement
):
    rng, polls = random.Random(8), []
    for station_id, change_probability in enumerate([0, 0.002, 0.02, 0.3]):
        timestamp, bikes = datetime(2026, 1, 24), 0
        while timestamp < datetime(2026, 3, 3):
            polls.append(
                (len(polls), "n", str(station_id), timestamp, timestamp, bikes)
            )
            timestamp += timedelta(hours=9 if rng.random() < change_probability else 2)
            bikes = 1 - bikes if rng.random() < change_probability else bikes
    rng.shuffle(polls)

    job = job_class(spark, str(tmp_path / "output"))
    for batch in (polls[200:], polls[1:200]):
        job.apply(create_df(spark, "station_polls", batch))
    files_before = set(job.result().inputFiles())
    job.apply(create_df(spark, "station_polls", polls[:1]))
    assert len(set(job.result().inputFiles()) - files_before) <= 3 < len(files_before)
    assert_matches_sql(
        job.result(), write_tables(tmp_path, station_polls=polls), statement
    )


def test_files_can_arrive_out_of_order(spark, odd_dir, tmp_path):
    archive = sorted(odd_rows.TABLES["station_files"], reverse=True)
    for batch in (archive[:5], archive[5:-2], archive[-2:]):
        files = {f"{day}/stations_output/{name}": body for day, name, body in batch}
        job = CurrentStations(
            spark, str(tmp_path / "output"), write_files(tmp_path / "in", files)
        )
        result_df = job.catch_up(job.watch(files_per_batch=10))
    assert_matches_sql(result_df, odd_dir, sql.STREAM_STATION_FILES)
    corrupt = ["array", "html", "junk", "text", "torn", "twice", "zero"]
    assert rows_of(job.quarantine.read(), "file_name") == [
        (f"stations_{n}.json",) for n in corrupt
    ]


def test_hidden_file_arriving_alone_is_ingested_exactly_once(
    spark, tmp_path, monkeypatch
):
    def ingest_files(**bikes):
        files = {
            f"{name}.json": {"stations": [{"id": 1, "bikes": n}]}
            for name, n in bikes.items()
        }
        write_files(folder, files)
        job = CurrentStations(spark, str(tmp_path / "output"), str(tmp_path / "in"))
        return dict(rows_of(job.catch_up(job.watch()), "network_id", "bikes"))

    folder = tmp_path / "in/2026-03-09/stations_output"
    assert ingest_files(a=1) == {"a": 1}
    assert ingest_files(_b=2) == {"a": 1, "_b": 2}

    monkeypatch.delattr(snapshots, "read_unlisted")
    write_files(folder, {"c.json": {"stations": [{"id": 1, "bikes": 3}]}})
    os.utime(folder, (1e9, 1e9))
    assert ingest_files() == {"a": 1, "_b": 2, "c": 3}
    monkeypatch.delattr(snapshots, "unlisted_station_files")
    assert ingest_files() == {"a": 1, "_b": 2, "c": 3}
