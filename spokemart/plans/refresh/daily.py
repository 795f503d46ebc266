"""The daily run: load, build, stage, check, publish.

Each completed task is checkpointed in the day's journal, so an interrupted run resumes where it
left off. Tasks are also idempotent, in case a run stops between a task and its checkpoint.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from threading import Lock
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokemart.operators.ranking import first_per_key
from spokemart.plans.ingest.loads import BadSnapshot, load_networks, load_stations
from spokemart.plans.mart.build import write_mart
from spokemart.plans.quality.gate import GateFailed, enforce_checks, reconcile
from spokemart.plans.warehouse import Warehouse
from spokemart.schemas import to_ddl
from spokemart.session import run_concurrently
from spokemart.sources.snapshots import (
    Snapshot,
    get_snapshot_fingerprint,
    find_snapshots,
)
from spokemart.storage.commits import CommitLog
from spokemart.storage.lease import Lease
from spokemart.storage.tables import create_empty_df

log = logging.getLogger(__name__)

PausePoint = Literal["load", "publish"]

RUN_LOG = {
    "snapshot_date": "date",
    "status": "string",
    "failed_checks": "string",
    "base_networks": "bigint",
    "base_stations": "bigint",
    "live_date": "date",
    "live_rows": "bigint",
}


@dataclass(frozen=True)
class RunSettings:
    """Task retry count, retry delay, and the lease timeout that frees a crashed run's lock."""

    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=1)
    lease: timedelta = timedelta(minutes=1)


def refresh(
    spark: SparkSession,
    snapshots_dir: str,
    output_dir: str,
    settings: RunSettings = RunSettings(),
    view: str | None = None,
) -> DataFrame:
    """Process every pending snapshot under `snapshots_dir` and return the live mart.

    A failed or blocked run keeps its loaded data, leaves the live mart unchanged and does not
    stop later runs. Use `read_run_log` for each day's status. Publishing also repoints the
    catalog `view`, if one was specified in this call or an earlier one.
    """
    warehouse = Warehouse(spark, output_dir, view)
    for snapshot in find_snapshots(spark, snapshots_dir):
        DailyRun(warehouse, snapshot, settings).run()
    return warehouse.mart.live()


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return each finished day's status (`published`, `blocked` or `failed`) and row counts."""
    run_log = _open_run_log(warehouse)
    if not run_log.last_number():
        return create_empty_df(warehouse.spark, RUN_LOG)
    entries = warehouse.spark.read.schema(to_ddl(RUN_LOG)).json(run_log.path)
    numbered_entries = entries.withColumn("entry", F.col("_metadata.file_name"))
    return first_per_key(numbered_entries, ["snapshot_date"], [F.desc("entry")]).drop(
        "entry"
    )


class DailyRun:
    """A resumable pipeline run for one snapshot."""

    def __init__(
        self,
        warehouse: Warehouse,
        snapshot: Snapshot,
        settings: RunSettings = RunSettings(),
    ) -> None:
        self._warehouse = warehouse
        self._snapshot = snapshot
        self._settings = settings
        self._journal = CommitLog(
            warehouse.spark, f"{warehouse.path}/journal/{snapshot.day}"
        )
        self._lease = Lease(
            warehouse.spark,
            f"{warehouse.path}/lease",
            settings.lease,
            patience=settings.lease,
        )
        self._recording = Lock()
        self._finished: dict[str, dict] = {}

    def run(
        self, stop_after: PausePoint | None = None, rerun: bool = False
    ) -> dict | None:
        """Run the day's pending tasks and return its run log entry.

        With `stop_after`, pause after that task and return None; a later call resumes. With
        `rerun`, discard earlier progress first, which is required after repairing the day's files.
        Raises AlreadyRunning if another run holds the warehouse lease.
        """
        if not rerun and (entry := self._journal.latest()[1].get("log")):
            return entry
        with self._lease:
            self._warehouse.create_if_absent()
            if rerun:
                self._journal.append({}, after=self._journal.last_number())
            _, self._finished = self._journal.latest()
            entry = self._run_tasks(stop_after)
            # Without pruning, a long backlog would leave a full copy of each table per day.
            self._warehouse.prune()
            return entry

    def _run_tasks(self, stop_after: PausePoint | None) -> dict | None:
        load_succeeded = self._load()
        if stop_after == "load":
            return None
        if not load_succeeded:
            return self._task("log", partial(self._log, "failed", []))

        self._task("build", self._build)
        version = self._task("stage", self._stage)["version"]
        failed_checks = self._task("check", partial(self._check, version))[
            "failed_checks"
        ]
        if failed_checks:
            return self._task("log", partial(self._log, "blocked", failed_checks))

        self._task("publish", partial(self._publish, version))
        if stop_after == "publish":
            return None
        return self._task("log", partial(self._log, "published", []))

    def _load(self) -> bool:
        """Run the two independent loads concurrently and return whether both succeeded."""

        def run_load(loader: Callable) -> dict:
            return self._task(
                loader.__name__, partial(self._load_if_changed, loader, [])
            )

        load_tasks = [
            partial(run_load, loader) for loader in (load_networks, load_stations)
        ]
        results = run_concurrently(self._warehouse.spark, *load_tasks)
        return not any("error" in result for result in results)

    def _load_if_changed(
        self, loader: Callable, failures: list[tuple[list, BadSnapshot]]
    ) -> dict:
        """Load the snapshot, or re-raise the last validation error if its files are unchanged."""
        fingerprint = get_snapshot_fingerprint(self._warehouse.spark, self._snapshot)
        if failures and failures[-1][0] == fingerprint:
            raise failures[-1][1]
        try:
            return loader(self._warehouse, self._snapshot).counts
        except BadSnapshot as error:
            failures.append((fingerprint, error))
            raise

    def _build(self) -> dict:
        # Compact first so the build, check and log tasks do not each have to merge the changes.
        self._warehouse.stations.compact_if_heavy()
        mart_files = self._warehouse.mart_files
        row_count = (
            self._warehouse.networks.stored_rows()
            + self._warehouse.stations.stored_rows()
        )
        write_mart(
            *self._base_tables(), mart_files, in_ranges=True, input_rows=row_count
        )
        return {}

    def _stage(self) -> dict:
        return {"version": self._warehouse.stage_mart()}

    def _check(self, version: int) -> dict:
        candidate = self._warehouse.mart.candidate(version)
        try:
            enforce_checks(
                reconcile(
                    *self._base_tables(), self._warehouse.mart_files.read(), candidate
                )
            )
        except GateFailed as error:
            log.error("%s: %s", self._snapshot.day, error)
            return {"failed_checks": error.checks}
        return {"failed_checks": []}

    def _publish(self, version: int) -> dict:
        self._lease.renew()
        return {"rows": self._warehouse.mart.publish(version, str(self._snapshot.day))}

    def _log(self, status: str, failed_checks: list[str]) -> dict:
        mart = self._warehouse.mart
        # Read the mart back only once, after publishing it. Later runs reuse the recorded count.
        count_live = mart.live().count if status == "published" else mart.live_rows
        count_tasks = (
            self._warehouse.networks.stored_rows,
            self._warehouse.stations.count,
            count_live,
        )
        network_count, station_count, live_count = run_concurrently(
            self._warehouse.spark, *count_tasks
        )
        entry = {
            "snapshot_date": str(self._snapshot.day),
            "status": status,
            "failed_checks": ",".join(failed_checks),
            "base_networks": network_count,
            "base_stations": station_count,
            "live_date": self._warehouse.mart.live_label(),
            "live_rows": live_count,
        }
        run_log = _open_run_log(self._warehouse)
        commit_number, last_entry = run_log.latest()
        if entry != last_entry:
            run_log.append(entry, after=commit_number)
        return entry

    def _task(self, name: str, task_fn: Callable[[], dict]) -> dict:
        """Return the task's result from the journal, or run the task and checkpoint its result."""
        if name not in self._finished:
            result = self._attempt(name, task_fn)
            with self._recording:
                self._lease.renew()
                self._finished[name] = result
                self._journal.append(self._finished, after=self._journal.last_number())
        return self._finished[name]

    def _attempt(self, name: str, task_fn: Callable[[], dict]) -> dict:
        """Run a task, retrying on any exception.

        On the final attempt, BadSnapshot becomes an error result; other errors propagate.
        """
        for _ in range(self._settings.retries):
            try:
                return task_fn()
            except Exception as error:
                log.warning(
                    "%s: %s failed and is retried: %s", self._snapshot.day, name, error
                )
                time.sleep(self._settings.retry_delay.total_seconds())
        try:
            return task_fn()
        except BadSnapshot as error:
            log.error("%s: %s failed: %s", self._snapshot.day, name, error)
            return {"error": str(error)}

    def _base_tables(self) -> tuple[DataFrame, DataFrame]:
        return self._warehouse.networks.read(), self._warehouse.stations.read()


def _open_run_log(warehouse: Warehouse) -> CommitLog:
    return CommitLog(warehouse.spark, f"{warehouse.path}/run_log")
