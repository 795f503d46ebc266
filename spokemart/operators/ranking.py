"""Ranking, deduplication, upserts and row numbering for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.columns import ColumnOrName
from spokemart.operators.joins import lookup_join, split_by_bloom_filter
from spokemart.storage.scratch import materialize

Columns = Sequence[ColumnOrName]


def top_n_per_key(df: DataFrame, keys: Columns, order_by: Columns, n: int) -> DataFrame:
    """Return the first `n` rows per key in the given order, with a one-based rank in `place`.

    For `n` up to 1,000, Spark applies the limit in every task before the shuffle, so a skewed key
    shuffles at most `n` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the entire first row per key. Unlike `dropDuplicates`, this is deterministic."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Columns
) -> DataFrame:
    """Deduplicate like `first_per_key`, for stored data with few duplicate keys.

    Scans `df` three times, but shuffles only the key hashes and the possible duplicates.
    """
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = (
        df.groupBy(key_hash.alias("_digest"))
        .count()
        .filter("count > 1")
        .select("_digest")
    )
    unique_rows, candidates = split_by_bloom_filter(df, key_hash, duplicate_hashes)
    return unique_rows.union(first_per_key(candidates, keys, order_by))


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: Columns = ()
) -> DataFrame:
    """Upsert `updates` into `target`, replacing whole rows for existing keys and adding new keys.

    `order_by` deduplicates the updates; without it, their keys must be unique. Only the update keys
    are joined to `target`, so a small batch does not shuffle the table.
    """
    deduplicated = first_per_key(updates, keys, order_by) if order_by else updates
    unchanged = lookup_join(target, updates.select(*keys).distinct(), keys, "left_anti")
    return unchanged.union(deduplicated.select(*target.columns))


def number_rows(df: DataFrame, keys: Sequence[str], order_by: Columns) -> DataFrame:
    """Add each row's zero-based `position` in its group, the `group_size` and a unique `row_id`.

    A window would sort each group in one task. Instead, the table is range-partitioned across group
    boundaries, and the offsets are computed from just one count per partition and group.
    `order_by` must leave no ties within a group.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "row_id": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy(*keys, "_range").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("size")
    )
    group_window = Window.partitionBy(*keys)
    rows_before = F.sum("size").over(group_window.orderBy("_range")) - F.col("size")
    offsets = partition_stats.select(
        *keys,
        "_range",
        (rows_before - F.col("first_id")).alias("_offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    return (
        lookup_join(partitioned, offsets, [*keys, "_range"])
        .withColumn("position", F.col("row_id") + F.col("_offset"))
        .drop("_range", "_offset")
    )
