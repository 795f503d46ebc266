"""Load snapshots into the stored base tables.

Each load parses its files once into a landing table that lists every record and skipped file with
its outcome (`fate`). Both the upsert and the load report read from that table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokemart.operators.ranking import deduplicate_by_key, upsert
from spokemart.plans.ingest.files import (
    DAMAGED_STATUSES,
    FILE_ORDER,
    explode_networks,
    explode_stations,
)
from spokemart.plans.warehouse import Warehouse
from spokemart.schemas import STATION_KEY
from spokemart.session import run_concurrently
from spokemart.sources.snapshots import (
    Snapshot,
    read_directory_files,
    read_station_files,
)
from spokemart.storage.folders import Folder
from spokemart.storage.keyed import KeyedTable
from spokemart.storage.scratch import materialize
from spokemart.storage.tables import CODEC, Table

log = logging.getLogger(__name__)

_NETWORK_OUTCOMES = ("accepted", "no_id", "not_object", "empty", "bad_file")
_STATION_OUTCOMES = (
    "accepted",
    "rejected",
    "not_object",
    "empty",
    *DAMAGED_STATUSES,
    "ignored",
)


class BadSnapshot(ValueError):
    """The snapshot's files are missing or unusable. The table was not changed."""


@dataclass(frozen=True)
class LoadReport:
    """The result of a load: `counts` by outcome, and the `landed` rows stored at `path`."""

    counts: dict[str, int]
    landed: DataFrame
    path: str

    def accepted(self) -> DataFrame:
        """Return the accepted records, including duplicates."""
        return self.landed.filter(F.col("fate") == "accepted")

    def skipped(self) -> DataFrame:
        """Return skipped records by file and position, and skipped or empty files by name."""
        return self.landed.filter(F.col("fate") != "accepted").select(
            *FILE_ORDER, "fate"
        )


@dataclass(frozen=True)
class LandedSnapshot:
    """A landed snapshot, ready to upsert unless `defect` holds a validation error."""

    table: Table
    keys: Sequence[str]
    report: LoadReport
    defect: str | None

    def apply(self) -> LoadReport:
        """Upsert the first record per key in one commit, or raise BadSnapshot."""
        self.table.create_if_absent()
        if self.defect:
            raise BadSnapshot(self.defect)
        accepted = self.report.accepted()
        if isinstance(self.table, KeyedTable):
            self.table.upsert(deduplicate_by_key(accepted, self.keys, FILE_ORDER))
        else:
            self.table.update(
                lambda existing: upsert(existing, accepted, self.keys, FILE_ORDER)
            )
        return self.report


def land_networks(warehouse: Warehouse, snapshot: Snapshot) -> LandedSnapshot:
    """Parse the snapshot's network directory. Any malformed file invalidates the whole load."""
    records = explode_networks(read_directory_files(warehouse.spark, [snapshot]))
    report = _land(records, warehouse, f"{snapshot.day}-networks", _NETWORK_OUTCOMES)
    validation_error = None
    if not any(report.counts.values()):
        validation_error = f"{snapshot.path} holds no network directory."
    elif report.counts["bad_file"]:
        validation_error = (
            f"{snapshot.path} has malformed directory files, see {report.path}."
        )
    return LandedSnapshot(warehouse.networks, ["id"], report, validation_error)


def land_stations(warehouse: Warehouse, snapshot: Snapshot) -> LandedSnapshot:
    """Parse the snapshot's stations. Malformed files and records are skipped and reported."""
    records = explode_stations(read_station_files(warehouse.spark, [snapshot]))
    report = _land(records, warehouse, f"{snapshot.day}-stations", _STATION_OUTCOMES)
    has_feeds = sum(report.counts.values()) > report.counts["ignored"]
    validation_error = (
        None if has_feeds else f"{snapshot.path} holds no station file named *.json."
    )
    return LandedSnapshot(warehouse.stations, STATION_KEY, report, validation_error)


def load_networks(warehouse: Warehouse, snapshot: Snapshot) -> LoadReport:
    """Upsert one snapshot's network directory into the networks table."""
    return land_networks(warehouse, snapshot).apply()


def load_stations(warehouse: Warehouse, snapshot: Snapshot) -> LoadReport:
    """Upsert one snapshot's stations into the stations table."""
    return land_stations(warehouse, snapshot).apply()


def load_in_order(
    land_snapshot: Callable[[Warehouse, Snapshot], LandedSnapshot],
    warehouse: Warehouse,
    snapshots: Sequence[Snapshot],
) -> None:
    """Parse snapshots concurrently and apply them sequentially, skipping invalid ones."""
    tasks = [partial(land_snapshot, warehouse, snapshot) for snapshot in snapshots]
    for snapshot, landed in zip(snapshots, run_concurrently(warehouse.spark, *tasks)):
        try:
            landed.apply()
        except BadSnapshot as error:
            log.error("%s was not loaded: %s", snapshot.day, error)
        warehouse.prune()


def _land(
    records: DataFrame, warehouse: Warehouse, label: str, outcomes: Sequence[str]
) -> LoadReport:
    folder = Folder(warehouse.spark, warehouse.landing_dir).new_subfolder(label)
    observation = Observation()
    outcome_counts = [
        F.count_if(F.col("fate") == outcome).alias(outcome) for outcome in outcomes
    ]
    landed = materialize(records.observe(observation, *outcome_counts), folder, CODEC)
    report = LoadReport(observation.get, landed, folder.path)
    log.info("%s: %s, listed in %s", label, report.counts, report.path)
    return report
