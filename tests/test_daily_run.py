"""Test the daily run with interruptions, crashes and bad loads. The corrupt files are synthetic."""

import json
import random
import time
from datetime import date, timedelta

import pytest

from spokemart import cli
from spokemart.plans.refresh.daily import RunSettings
from spokemart.sources.snapshots import Snapshot
from tests.support import write_files

NO_RETRY_DELAY_SETTINGS = RunSettings(retry_delay=timedelta(0))


class SimulatedCrash(BaseException):
    """Simulates process termination, bypassing error handling and retries."""


@pytest.fixture
def deliver(tmp_path):
    def write_snapshot(
        day, renting=True, directory='{"networks": [{"id": "a"}, {"id": "b"}]}'
    ):
        feed = {"stations": [{"id": 1, "bikes": day, "extra": {"renting": renting}}]}
        files = {"networks.json": directory, "stations_output/stations_a.json": feed}
        load_date = date(2026, 3, day)
        return Snapshot(
            load_date, write_files(tmp_path / "snapshots" / str(load_date), files)
        )

    return write_snapshot


def test_cli_runs_query_by_name(spark, odd_dir, capsys):
    assert cli.main(["query", "top_countries", odd_dir], spark) == 0
    assert "XA" in capsys.readouterr().out
    assert cli.main(["query", "top_countries", odd_dir, "--country", "XC"], spark) == 0
    assert "XA" not in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no countries"):
        cli.main(["query", "row_funnel", odd_dir, "--country", "XC"], spark)


@pytest.mark.parametrize(
    "command", ["dashboard", "history", "rollback", "unused", "profile"]
)
def test_cli_rejects_nonexistent_folder(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="mistyped"):
        cli.main([command, str(tmp_path / "mistyped")], spark)
