"""Merge-on-read tables, where an update writes only the changed rows.

Changed rows go to a small delta folder for their partition, tagged with the commit version, and
reads return the latest row per key. A partition is compacted once it accumulates too many deltas.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokemart.functions.columns import zero_if_null
from spokemart.operators.joins import diff_tables, lookup_join, matched, anti_join
from spokemart.schemas import Schema, to_ddl
from spokemart.storage.folders import Folder
from spokemart.storage.tables import Transform, Table, part_of

# Deltas below this fraction of the base data size, or below this size, are cheap to merge on read.
_LIGHT_SHARE, _LIGHT_BYTES = 0.1, 1 << 17


class KeyedTable(Table):
    """A table with primary key `keys`. A key must always map to the same partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        part_by: str | None = None,
        *,
        keys: Sequence[str],
        max_changes: int = 48,
    ) -> None:
        super().__init__(spark, path, schema, part_by)
        self.keys = list(keys)
        self._max_changes = max_changes

    def read(
        self, parts: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        folders = self.folders(version, parts)
        delta_paths = _get_delta_paths(folders)
        if not delta_paths:
            return self._scan(folders.values())
        changed_keys_df = self._changed_keys(delta_paths)
        is_not_deleted = _is_not_deleted()
        is_superseded = _is_superseded()
        if self._part_by:
            latest_versions_df = changed_keys_df.groupBy(*self.keys).agg(
                F.max("_changed").alias("_changed")
            )
            df = self._scan_marked(folders.values()).filter(is_not_deleted)
            return lookup_join(
                df, latest_versions_df, self.keys, "left_anti", is_superseded
            ).select(*self.schema)

        # An unpartitioned table is always read in full, so avoid shuffling the unchanged rows.
        *older_paths, latest_path = _sort_paths_by_version(folders)
        df = self._scan_marked([latest_path])
        if older_paths:
            df = anti_join(
                self._scan_marked(older_paths),
                changed_keys_df,
                self.keys,
                is_superseded,
            ).union(df)
        return df.filter(is_not_deleted).select(*self.schema)

    def count(self) -> int:
        """Count the rows `read` returns: stored rows minus tombstones and superseded rows."""
        version = self.version()
        folders = self.folders(version)
        stored_count = self.stored_rows(version)
        delta_paths = _get_delta_paths(folders)
        if not delta_paths:
            return stored_count
        excluded_df = self._scan_marked(delta_paths).filter("_removed")
        if older_paths := _sort_paths_by_version(folders)[:-1]:
            non_deleted_df = self._scan_marked(older_paths).filter(_is_not_deleted())
            superseded_df = matched(
                non_deleted_df,
                self._changed_keys(delta_paths),
                self.keys,
                _is_superseded(),
            )
            excluded_df = excluded_df.union(superseded_df)
        return stored_count - excluded_df.count()

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key without reading existing data. Keys must be unique in `df`."""
        parts = self.parts_of(df) if self._part_by else {""}
        self._record(df.withColumn("_removed", F.lit(False)), parts, self.version())

    def merge(self, df: DataFrame, resolve_conflicts: Transform) -> set[str]:
        """Merge `df` into the table and return the partitions its rows belong to.

        `resolve_conflicts` receives the union of the incoming rows and the existing rows with the
        same keys, and returns the rows to keep.
        """
        parts, df = self.parts_of(df), df.select(*self.schema)
        self.revise(
            lambda existing_df: resolve_conflicts(existing_df.union(df)),
            parts,
            df.select(*self.keys),
        )
        return parts

    def revise(
        self, transform: Transform, parts: Collection[str], scope_df: DataFrame
    ) -> None:
        """Replace the rows in `parts` that match `scope_df` with the result of transforming them."""
        version = self.version()
        existing_df = filter_by_scope(self.read(parts, version), scope_df)
        updated_df = transform(existing_df).select(*self.schema)
        if self.folders(version, parts):
            self.apply(diff_tables(existing_df, updated_df, self.keys), parts, version)
        else:
            self._write(updated_df, parts, version, {})

    def apply(self, diff_df: DataFrame, parts: Collection[str], version: int) -> None:
        """Commit a `diff_tables` result based on `version`, which must still be the latest."""
        changes_df = diff_df.select(
            F.coalesce("new", "old").alias("row"), F.isnull("new").alias("_removed")
        )
        self._record(changes_df.select("row.*", "_removed"), parts, version)

    def compact(self, max_changes: int = 0) -> None:
        """Rewrite each partition that has more than `max_changes` delta folders."""
        delta_counts = Counter(
            part_of(name) for name in self.folders() if name != part_of(name)
        )
        if parts_to_compact := {
            part for part, count in delta_counts.items() if count > max_changes
        }:
            self.update(lambda df: df, parts_to_compact)

    def compact_if_heavy(self) -> None:
        """Compact if the deltas are large enough to slow reads. Call before repeated full scans."""
        sizes = {
            name: Folder(self.spark, path).size()[1]
            for name, path in self.folders().items()
        }
        delta_bytes = sum(size for name, size in sizes.items() if name != part_of(name))
        if delta_bytes > max(
            _LIGHT_SHARE * (sum(sizes.values()) - delta_bytes), _LIGHT_BYTES
        ):
            self.compact()

    def _record(
        self, changes_df: DataFrame, parts: Collection[str], version: int
    ) -> None:
        delta_df = changes_df.select(
            *self.schema, "_removed", F.lit(version + 1).cast("long").alias("_version")
        )
        self._write(delta_df, parts, version, {}, appending=True)
        self.compact(self._max_changes)

    def _scan_marked(self, paths: Collection[str]) -> DataFrame:
        """Read rows with the `_version` and `_removed` columns, which are null outside deltas."""
        schema_with_metadata = (
            f"{to_ddl(self.schema)}, _version bigint, _removed boolean"
        )
        return self.spark.read.schema(schema_with_metadata).parquet(*paths)

    def _changed_keys(self, delta_paths: Collection[str]) -> DataFrame:
        return self._scan_marked(delta_paths).select(
            *self.keys, F.col("_version").alias("_changed")
        )


def filter_by_scope(df: DataFrame, scope_df: DataFrame) -> DataFrame:
    """Filter `df` with a semi join on all columns of `scope_df`."""
    return lookup_join(df, scope_df.distinct(), scope_df.columns, "left_semi")


def _get_delta_paths(folders: dict[str, str]) -> list[str]:
    return [path for name, path in folders.items() if name != part_of(name)]


def _sort_paths_by_version(folders: dict[str, str]) -> list[str]:
    sorted_names = sorted(folders, key=lambda name: int(name.partition("+")[2] or 0))
    return [folders[name] for name in sorted_names]


def _is_not_deleted() -> Column:
    return ~F.equal_null("_removed", F.lit(True))


def _is_superseded() -> Column:
    return zero_if_null("_version") < F.col("_changed")
