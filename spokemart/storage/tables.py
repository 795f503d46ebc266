"""Parquet tables with atomic writes.

Plain Parquet has no MERGE and cannot be overwritten while it is being read. Each write therefore
goes to a new folder, followed by a commit listing the folders that make up the table. Readers see
either the old version or the new one, and a job that fails midway leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokemart.schemas import Schema, to_ddl, to_struct_type
from spokemart.storage.commits import CommitLog
from spokemart.storage.folders import Folder, OwnedFolder

# Each commit lists every partition, so cap the count at a practical size for a folder listing.
MAX_PARTS = 50_000

_COMMITS = "_commits"

# These tables are mostly IDs and JSON text, and Spark's default codec compresses IDs poorly.
CODEC = "zstd"

Transform = Callable[[DataFrame], DataFrame]


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    null_row_df = spark.range(1).select(
        F.lit(None).cast(to_struct_type(schema)).alias("row")
    )
    return null_row_df.select("row.*").filter(F.lit(False))


def part_of(folder: str) -> str:
    """Return the partition of a `Table.folders` key. Delta folder keys end in `+<version>`."""
    return folder.partition("+")[0]


class Table:
    """A versioned table that reads as empty until its first commit.

    `part_by` is an optional SQL expression that yields a date, number or simple string for each row.
    Each value is a partition ("part") with its own folder, and can be read or replaced separately.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, part_by: str | None = None
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._part_by = part_by
        self._folder = Folder(spark, path)
        self._log = CommitLog(spark, f"{path}/{_COMMITS}")
        self._written: dict[str, tuple[OwnedFolder, str]] = {}

    @classmethod
    def bucketed(
        cls,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: str,
        buckets: int | None = None,
        **options,
    ) -> Self:
        """Return a table hash-partitioned on column `key`, so small updates rewrite little data.

        An existing table keeps its bucket count. A new table defaults to the session's number of
        shuffle partitions, which is expected to be tuned to the data volume.
        """
        _, commit = CommitLog(spark, f"{path}/{_COMMITS}").latest()
        if buckets is None:
            buckets = min(
                int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_PARTS
            )
        if not 1 <= buckets <= MAX_PARTS:
            raise ValueError(
                f"A table can have 1 to {MAX_PARTS} buckets, not {buckets}."
            )
        part_by = commit.get("part_by", f"pmod(xxhash64({key}), {buckets})")
        return cls(spark, path, schema, part_by, **options)

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._log.last_number()

    def note(self) -> dict:
        """Return the user metadata committed with the current version."""
        return self._commit(self.version()).get("note", {})

    def create_if_absent(self, rows: DataFrame | None = None) -> None:
        """Commit an initial version, empty or containing `rows`, if the table has no commits."""
        if self.version():
            return
        if rows is None:
            self._log.append({"folders": {}, "part_by": self._part_by}, after=0)
        else:
            self._write(rows, None, 0, {})

    def folders(
        self, version: int | None = None, parts: Collection[str] | None = None
    ) -> dict[str, str]:
        """Return the Parquet folder paths, by default for all partitions of the current version."""
        commit = self._commit(self.version() if version is None else version)
        return {
            part: f"{self._folder.path}/{name}"
            for part, name in commit.get("folders", {}).items()
            if parts is None or part_of(part) in parts
        }

    def read(
        self, parts: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read some or all partitions. Later commits do not affect the returned DataFrame."""
        return self._scan(self.folders(version, parts).values())

    def read_by_file(self) -> DataFrame:
        """Read all rows in part-file order. No task reads more than one file."""
        file_dfs = [
            self._scan([f"{folder.rstrip('/')}/{file.rpartition('/')[2]}"])
            for folder in self.folders().values()
            for file in sorted(self._scan([folder]).inputFiles())
        ]
        return reduce(
            lambda left, right: left.union(right), file_dfs or [self._scan([])]
        )

    def stored_rows(self, version: int | None = None) -> int:
        """Return the physical row count of a version, including rows superseded by deltas.

        Unpartitioned tables record row counts on write. Only folders without a count are scanned.
        """
        version = self.version() if version is None else version
        row_counts = self._commit(version).get("rows", {})
        uncounted_paths = [
            path
            for name, path in self.folders(version).items()
            if name not in row_counts
        ]
        return sum(row_counts.values()) + (
            self._scan(uncounted_paths).count() if uncounted_paths else 0
        )

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows`."""
        distinct_parts = rows.select(self._part()).distinct().take(MAX_PARTS + 1)
        return self._within_limit({part for (part,) in distinct_parts})

    def replace(self, rows: DataFrame, parts: Collection[str] | None = None) -> int:
        """Overwrite some or all partitions with `rows` and return the new version."""
        return self._write(rows, parts, self.version(), {})

    def update(
        self,
        transform: Transform,
        parts: Collection[str] | None = None,
        note: dict | None = None,
    ) -> int:
        """Rewrite some or all partitions by applying `transform`, and return the new version.

        Raises CommitConflict and leaves the table unchanged if another writer commits first.
        """
        version = self.version()
        return self._write(
            transform(self.read(parts, version)), parts, version, note or {}
        )

    def prune(self, keep: int = 1) -> None:
        """Delete folders written by this instance that the last `keep` versions do not reference.

        Folders written by other runs are never deleted; use `unused_folders` to list them.
        """
        for path in self._written.keys() - self._used_folders(keep):
            folder, name = self._written.pop(path)
            folder.remove(name)

    def unused_folders(
        self, keep: int = 1, pinned_versions: Collection[int] = ()
    ) -> list[str]:
        """List the data folders not referenced by the last `keep` versions or `pinned_versions`.

        A retention job may delete them while no writer is active.
        """
        stored_paths = {
            f"{self._folder.path}/{data_folder}/{name}"
            for data_folder in self._folder.subfolders()
            if data_folder.startswith("data-")
            for name in self._part_folders(data_folder)
        }
        return sorted(stored_paths - self._used_folders(keep, pinned_versions))

    def _write(
        self,
        rows: DataFrame,
        parts: Collection[str] | None,
        version: int,
        note: dict,
        appending: bool = False,
    ) -> int:
        if parts is not None and not parts:
            return version
        target = self._folder.new_subfolder("data")
        rows = rows if appending else rows.select(*self.schema)
        suffix, row_counts = f"+{version + 1}" if appending else "", {}
        if self._part_by is None:
            # In the write stage, Spark counts each task's metrics once, even if the task is retried.
            observation = Observation()
            rows = rows.observe(observation, F.count("*").alias("rows"))
            rows.write.parquet(target.path, compression=CODEC)
            row_counts[suffix] = observation.get["rows"]
        else:
            rows = rows.withColumn("part", self._part())
            if parts is not None:
                rows = rows.filter(F.col("part").isin(sorted(parts)))
            # Rebalance to write one file per small partition and split large ones across tasks.
            writer = rows.hint("rebalance", "part").write.partitionBy("part")
            writer.parquet(target.path, compression=CODEC)

        base_commit = {} if parts is None else self._commit(version)
        base_folders, row_counts = (
            base_commit.get("folders", {}),
            base_commit.get("rows", {}) | row_counts,
        )
        folders = {
            key: name
            for key, name in base_folders.items()
            if appending or part_of(key) not in parts
        }
        names = self._part_folders(target.name)
        if not names:
            target.remove()
        for name in names:
            folders[name.removeprefix("part=") + suffix] = f"{target.name}/{name}"
            self._written[f"{target.path}/{name}"] = (target, name)
        self._within_limit(set(map(part_of, folders)))
        row_counts = {
            name: count for name, count in row_counts.items() if name in folders
        }
        commit = {
            "folders": folders,
            "rows": row_counts,
            "part_by": self._part_by,
            "note": note,
        }
        return self._log.append(commit, after=version)

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def _within_limit(self, parts: set[str]) -> set[str]:
        if len(parts) > MAX_PARTS:
            raise ValueError(
                f"{self._part_by} divides the rows into more than {MAX_PARTS} parts."
            )
        return parts

    def _commit(self, version: int) -> dict:
        commit = self._log.entry(version)
        if commit and commit["part_by"] != self._part_by:
            raise ValueError(f"{self._folder.path} is divided by {commit['part_by']}.")
        return commit

    def _part(self) -> Column:
        return F.expr(self._part_by).cast("string")

    def _part_folders(self, data_folder: str) -> list[str]:
        return [""] if self._part_by is None else self._folder.subfolders(data_folder)

    def _used_folders(
        self, keep: int, pinned_versions: Collection[int] = ()
    ) -> set[str]:
        recent_versions = range(self.version(), 0, -1)[: max(keep, 1)]
        return {
            path
            for version in {*recent_versions, *pinned_versions}
            for path in self.folders(version).values()
        }
