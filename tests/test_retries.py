"""Test retries of tasks that fail after producing their output, simulating executor loss."""

from pyspark import TaskContext

from spokemart.plans.companies import sql as companies_sql
from spokemart.plans.companies.groups import build_operator_groups
from spokemart.sources import snapshots
from spokemart.sources.tables import read_table
from tests.support import assert_matches_sql, rows_of


def fail_first_attempt(df):
    """Return the same rows, failing each task's first attempt after it yields all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_generated_ids_stay_consistent(spark, sample_dir):
    networks = fail_first_attempt(
        read_table(spark, sample_dir, "networks").repartition(4)
    )
    assert_matches_sql(
        build_operator_groups(networks), sample_dir, companies_sql.OPERATOR_GROUPS
    )


def test_restored_files_are_complete_and_not_duplicated(spark, tiny_dir, tmp_path):
    archive = read_table(spark, tiny_dir, "station_files")
    snapshots.restore_archive(
        fail_first_attempt(archive), str(tmp_path), snapshots.STATIONS_FOLDER
    )
    restored = snapshots.read_station_files(
        spark, snapshots.find_snapshots(spark, str(tmp_path))
    )
    assert rows_of(restored) == rows_of(archive)
