"""Test atomic commits, versioned tables, leases and scratch space."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from spokemart.storage import tables
from spokemart.storage.commits import CommitConflict, CommitLog
from spokemart.storage.folders import Folder
from spokemart.storage.keyed import KeyedTable
from spokemart.storage.lease import LeaseHeldError, Lease
from spokemart.storage.reports import write_report
from spokemart.storage.scratch import materialize, get_shared_folder
from spokemart.storage.tables import Table
from tests.support import (
    create_df,
    list_parquet_files,
    read_parquet_rows,
    rows_of,
    count_job_input_rows,
)

TABLE_SCHEMA = {"day": "int", "value": "string"}


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, TABLE_SCHEMA, values)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "a table"), TABLE_SCHEMA, part_by="day")


def test_commit_log_returns_latest_entry_and_rejects_conflicting_append(
    spark, tmp_path
):
    log = CommitLog(spark, str(tmp_path))
    assert log.latest() == (0, {})
    for version in range(11):
        log.append({"number": version + 1}, after=version)
        assert CommitLog(spark, str(tmp_path)).latest() == (
            version + 1,
            {"number": version + 1},
        )
    with pytest.raises(CommitConflict):
        log.append({"number": "late"}, after=10)
    assert log.entry(11) == {"number": 11}


def test_write_if_absent_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    barrier = Barrier(2)

    def attempt_writes(writer: str) -> list[bool]:
        return [
            barrier.wait(60) >= 0 and folder.write_if_absent(str(n), writer)
            for n in range(1000)
        ]

    with ThreadPoolExecutor(2) as pool:
        first_results, second_results = pool.map(attempt_writes, ["first", "second"])
    assert first_results == [not succeeded for succeeded in second_results]
    assert first_results == [
        (tmp_path / str(n)).read_text() == "first" for n in range(1000)
    ]


def test_create_if_absent_preserves_existing_rows(open_table, rows):
    assert open_table().read().dtypes == list(TABLE_SCHEMA.items())
    open_table().create_if_absent(rows((1, "first")))
    open_table().create_if_absent(rows((1, "second")))
    open_table().create_if_absent()
    assert rows_of(open_table().read()) == [(1, "first")]


def test_partition_overwrite_preserves_other_partitions_and_read_snapshots(
    open_table, rows
):
    table = open_table()
    table.replace(rows((1, "a"), (2, "b"), (3, "c")))
    snapshot_df = table.read()
    folders_before = table.folders()
    table.replace(rows((2, "B"), (1, "not asked for")), parts={"2", "3"})
    assert rows_of(open_table().read()) == [(1, "a"), (2, "B")]
    assert table.folders()["1"] == folders_before["1"]
    assert rows_of(table.read({"2"})) == [(2, "B")]
    assert rows_of(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]


def test_failed_write_leaves_table_unchanged(spark, open_table, rows):
    table = open_table()
    table.replace(rows((1, "a")))
    failing_expr = "IF(id = 7, raise_error('x'), '') AS value"
    failing_df = spark.range(8).selectExpr("int(id) AS day", failing_expr)
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert (table.version(), rows_of(table.read())) == (1, [(1, "a")])


def test_update_from_stale_version_raises_commit_conflict(open_table, rows):
    def update_with_concurrent_write(stored_df):
        open_table().replace(rows((1, "faster")))
        return stored_df.union(rows((1, "slower")))

    with pytest.raises(CommitConflict):
        open_table().update(update_with_concurrent_write)
    assert rows_of(open_table().read()) == [(1, "faster")]


def test_table_rejects_mismatched_partitioning(spark, tmp_path, open_table, rows):
    open_table().replace(rows((1, "a")))
    with pytest.raises(ValueError, match="divided by day"):
        Table(spark, str(tmp_path / "a table"), TABLE_SCHEMA, part_by="day % 2").read()


def test_bucketed_table_keeps_bucket_count_and_rewrites_only_changed_buckets(
    spark, tmp_path, rows
):
    old_rows = [(day, "old") for day in range(40)]
    Table.bucketed(spark, str(tmp_path), TABLE_SCHEMA, "day", buckets=3).replace(
        rows(*old_rows)
    )
    table = Table.bucketed(spark, str(tmp_path), TABLE_SCHEMA, "day")
    folders_before = set(table.folders().values())
    table.update(
        lambda df: df.union(rows((7, "new"))), table.parts_of(rows((7, "new")))
    )
    assert (
        len(folders_before) == 3
        and len(set(table.folders().values()) - folders_before) == 1
    )
    assert sorted(rows_of(table.read())) == sorted([*old_rows, (7, "new")])


def test_partition_limit_applies_to_buckets_writes_and_updates(
    spark, tmp_path, open_table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    for num_buckets in (0, 3):
        with pytest.raises(ValueError, match="1 to 2 buckets"):
            Table.bucketed(spark, str(tmp_path), TABLE_SCHEMA, "day", num_buckets)
    with pytest.raises(ValueError, match="more than 2 parts"):
        open_table().replace(rows((1, "a"), (2, "b"), (3, "c")))
    open_table().replace(rows((1, "a"), (2, "b")))
    with pytest.raises(ValueError, match="more than 2 parts"):
        open_table().replace(rows((3, "c")), {"3"})
    assert rows_of(open_table().read()) == [(1, "a"), (2, "b")]


def test_keyed_table_writes_only_changes_until_compaction(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path), TABLE_SCHEMA, "day % 2", keys=["day"], max_changes=2
    )
    table.replace(rows(*((day, "old") for day in range(6))))
    files_before = list_parquet_files(tmp_path)
    snapshot_df = table.read()
    table.upsert(rows((1, "new"), (7, "new")))
    table.revise(
        lambda df: df.filter("day = 3"), {"1"}, rows((3,), (5,), (7,)).select("day")
    )
    assert sorted(
        row["day"]
        for row in read_parquet_rows(list_parquet_files(tmp_path) - files_before)
    ) == [1, 5, 7, 7]
    assert rows_of(table.read({"1"})) == [(1, "new"), (3, "old")]

    even_days_folder = table.folders()["0"]
    table.merge(
        rows((5, "back"), (3, "ignored")), lambda df: df.filter("value <> 'ignored'")
    )
    assert (
        table.folders().keys() == {"0", "1"}
        and table.folders()["0"] == even_days_folder
    )
    assert rows_of(table.read({"1"})) == [(1, "new"), (3, "old"), (5, "back")]
    assert rows_of(snapshot_df, "value") == [("old",)] * 6


def test_stored_row_count_of_each_version_requires_no_scan(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, keys=["day"])
    counts = []
    table.create_if_absent()
    table.replace(rows((1, "twice"), (1, "twice"), (2, "old"), (None, None)))
    table.upsert(rows((2, "new"), (None, "new"), (3, None)))
    table.upsert(rows())
    table.compact()
    table.replace(tables.create_empty_df(spark, TABLE_SCHEMA))
    assert (
        count_job_input_rows(
            spark, lambda: counts.extend(map(table.stored_rows, range(7)))
        )
        == 0
    )
    assert counts == [0, 0, 4, 7, 7, 5, 0]


@pytest.mark.parametrize("part_by", [None, "coalesce(day, 0) % 2"])
def test_keyed_table_count_handles_duplicates_null_keys_and_deletes(
    spark, tmp_path, rows, part_by
):
    table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, part_by, keys=["day"])
    assert table.count() == 0
    table.upsert(rows((9, "only a change")))
    assert table.count() == 1
    table.replace(rows(*[(1, "twice"), (2, "twice"), (None, None)] * 2, (3, "once")))
    assert table.count() == 7
    table.upsert(rows((2, "new"), (None, "new"), (4, None)))
    table.upsert(rows())
    assert table.count() == table.read().count() == 6
    delete_keys = rows((3,), (4,)).select("day")
    table.revise(
        lambda df: df.limit(0),
        table.parts_of(delete_keys) if part_by else {""},
        delete_keys,
    )
    assert table.count() == table.read().count() == 4
    table.upsert(rows((3, "back")))
    assert table.count() == table.read().count() == 5


def test_stored_rows_scans_folders_without_row_count_metadata(
    spark, tmp_path, open_table, rows
):
    open_table().replace(rows((1, "a"), (2, "b")))
    assert open_table().stored_rows() == 2

    rows((1, "a"), (2, "b")).write.parquet(f"{tmp_path}/older/data-0")
    commit = {"folders": {"": "data-0/"}, "part_by": None}
    CommitLog(spark, f"{tmp_path}/older/_commits").append(commit, after=0)
    legacy_table = KeyedTable(spark, f"{tmp_path}/older", TABLE_SCHEMA, keys=["day"])
    legacy_table.upsert(rows((3, "c")))
    assert legacy_table.stored_rows() == 3


def test_retried_task_rows_are_counted_once(spark, tmp_path):
    def yield_then_fail_once(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise OSError("executor is away")

    df = spark.range(100, numPartitions=2).selectExpr("int(id) AS day", "'' AS value")
    table = Table(spark, str(tmp_path), TABLE_SCHEMA)
    table.replace(df.mapInArrow(yield_then_fail_once, df.schema))
    assert table.stored_rows() == table.read().count() == 100


def test_prune_removes_only_folders_written_by_same_instance(open_table, rows):
    open_table().replace(rows((1, "from an earlier run")))
    table = open_table()
    previous_run_folder = table.folders()["1"]
    table.replace(rows((1, "superseded")))
    superseded_folder = table.folders()["1"]
    table.replace(rows((1, "current")))
    assert table.unused_folders() == sorted([previous_run_folder, superseded_folder])
    table.prune()
    assert table.unused_folders() == [previous_run_folder]
    assert rows_of(table.read()) == [(1, "current")]


def test_lease_is_exclusive_until_released(spark, tmp_path):
    def make_lease():
        return Lease(spark, str(tmp_path), timedelta(hours=1))

    with make_lease(), pytest.raises(LeaseHeldError), make_lease():
        pass
    with make_lease() as second_lease:
        second_lease.renew()


def test_expired_lease_can_be_acquired_and_previous_holder_cannot_renew(
    spark, tmp_path
):
    with Lease(spark, str(tmp_path), timedelta(0)) as expired_lease:
        with Lease(spark, str(tmp_path), timedelta(hours=1)), pytest.raises(
            LeaseHeldError
        ):
            expired_lease.renew()


def test_heartbeat_renews_lease_and_abandoned_lease_expires(spark, tmp_path):
    def make_lease():
        return Lease(
            spark, str(tmp_path), timedelta(seconds=2), patience=timedelta(seconds=5)
        )

    with make_lease():
        time.sleep(2.5)
        with pytest.raises(LeaseHeldError), make_lease():
            pass
    log = CommitLog(spark, str(tmp_path))
    abandoned_lease = {"expires": time.time() + 1}
    log.append(abandoned_lease, after=log.last_number())
    with make_lease():
        assert 0 <= time.time() - abandoned_lease["expires"] < 4


def test_materialize_writes_to_shared_folder(spark, rows):
    (file,) = materialize(rows((1, "a")).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("master", ["local", "local[8]", "local[*, 2]"])
def test_local_mode_does_not_require_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert get_shared_folder(SimpleNamespace(conf={}, sparkContext=context)).startswith(
        "file:"
    )


def test_write_report_returns_row_count_and_never_overwrites(spark, tmp_path, rows):
    assert write_report(rows((1, "a"), (2, "b")), str(tmp_path), "skipped") == 2
    assert write_report(rows(), str(tmp_path), "skipped") == 0
    assert len(list(Path(tmp_path, "reports").glob("skipped-*"))) == 2
