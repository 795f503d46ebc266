"""Bulk-synchronous best-fit bin packing of pieces into training sequences.

Sequential best-fit decreasing assigns each piece, longest first, to the smallest gap (the free
space in a sequence) that fits it. Here each pass does that for all pieces in parallel. Pending
pieces and open gaps are range-sorted together by descending size, which reduces best fit to
bracket matching: a gap is an opening bracket and a piece a closing one, so a piece's matching
bracket is its best fit once longer pieces are assigned. Each row's bracket depth is derived from
its rank, and rows at the same depth are matched using `lag`. Gaps are then updated for the next
pass.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokemart.llm.corpus import store, unwrap_rows, wrap_rows

# Sequences are opened only for pieces above this fraction of the longest pending length. Shorter
# pieces are deferred to fill the remaining gaps, as in sequential best-fit decreasing.
_OPENING_SHARE = 2 / 3

# `monotonically_increasing_id` stores the partition id above this many low bits.
_ROW_BITS = 33


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Raises ValueError if any piece's `length` exceeds `capacity`. The number of passes is roughly
    logarithmic in the capacity, and each pass collects and broadcasts only one row per size and
    partition.

    Duplicate rows are separate pieces, and pieces of equal length are assigned in input order. A
    piece with a null or non-positive length is left unassigned and gets nulls. The two result
    columns overwrite input columns of the same name; all others pass through. Empty input returns
    an empty result.
    """
    size = F.col("length").cast("long")
    row_id = F.monotonically_increasing_id()
    indexed = store(wrap_rows(pieces, size.alias("size"), row_id.alias("id")))
    empty_assignments = (
        F.array().cast("array<struct<id: long, size: long>>").alias("taken")
    )
    pending = indexed.filter(F.col("size") > 0)
    states = [
        _range_partition_by_size(
            pending.select(
                F.lit(False).alias("is_gap"), "id", "size", empty_assignments
            )
        )
    ]
    num_sequences = 0
    while (runs := _Runs(states[-1], capacity)).longest:
        new_sequence_ids = range(num_sequences, num_sequences + runs.sequences_needed())
        states.append(
            _range_partition_by_size(
                _match_pieces_to_gaps(
                    _assign_bracket_levels(states[-1], runs, new_sequence_ids)
                )
            )
        )
        num_sequences = new_sequence_ids.stop

    assignments = reduce(DataFrame.unionByName, states).select(
        F.col("id").alias("sequence_id"), F.inline("taken")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id")
    offset = F.sum("size").over(sequence_window) - F.col("size")
    packed = indexed.join(
        assignments.select("id", "sequence_id", offset.alias("offset")), "id", "left"
    )
    return unwrap_rows(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: token `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class _Runs:
    """A run-length summary of the sorted state by partition, `size` and `is_gap`, in sort order."""

    def __init__(self, state: DataFrame, capacity: int) -> None:
        runs = state.groupBy(
            F.shiftright("position", _ROW_BITS).alias("range"), "size", "is_gap"
        )
        runs = runs.agg(F.min("position").alias("first"), F.count("*").alias("rows"))
        self.table = runs.coalesce(1).toArrow().sort_by("first")
        self.capacity = capacity
        self.size, self.is_gap, self.rows = (
            self.table[name].to_numpy() for name in ("size", "is_gap", "rows")
        )
        self.longest = int(self.size[~self.is_gap].max(initial=0))
        self.shortest = int(self.size[~self.is_gap].min(initial=capacity))
        if self.longest > capacity:
            raise ValueError(
                f"A piece of length {self.longest} exceeds the capacity {capacity}."
            )

    def sequences_needed(self) -> int:
        """Return a lower bound, by total size and count, on new sequences for the longest pieces."""
        length_threshold = min(self.longest * _OPENING_SHARE, self.capacity / 2)
        signed_counts = np.where(self.is_gap, -self.rows, self.rows)
        lower_bound = 0
        for length in np.unique(
            self.size[~self.is_gap & (self.size > length_threshold)]
        ):
            eligible_counts = signed_counts * (self.size >= length)
            excess_size = eligible_counts @ self.size
            excess_pieces = eligible_counts @ np.where(
                self.is_gap, self.size // length, 1
            )
            per_sequence = self.capacity // length
            lower_bound = max(
                lower_bound,
                -(-excess_size // self.capacity),
                -(-excess_pieces // per_sequence),
            )
        return int(lower_bound)

    def with_depths(self, initial_depth: int) -> pa.Table:
        """Return the runs with their slots per row (`seats`) and starting bracket `depth`.

        A gap has one slot for each piece of the longest length it could hold, and at least one.
        """
        slots = np.where(self.is_gap, np.maximum(1, self.size // self.longest), 1)
        depth_deltas = np.where(self.is_gap, slots, -1) * self.rows
        depths = initial_depth + depth_deltas.cumsum() - depth_deltas
        return self.table.append_column("seats", [slots]).append_column(
            "depth", [depths]
        )


def _range_partition_by_size(state: DataFrame) -> DataFrame:
    """Range-partition, sort and materialize the rows by descending size, gaps first.

    Including `id` in the key spreads rows of the same size across partitions, avoiding skew.
    """
    sort_keys = [F.desc("size"), F.desc("is_gap"), "id"]
    sorted_state = state.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return store(sorted_state.withColumn("position", F.monotonically_increasing_id()))


def _assign_bracket_levels(
    state: DataFrame, runs: _Runs, new_sequence_ids: range
) -> DataFrame:
    """Assign a bracket `level` to each pending piece and to each slot of every usable gap."""
    spark = state.sparkSession
    slots = runs.capacity // runs.longest
    empty_sequences = spark.range(
        new_sequence_ids.start, new_sequence_ids.stop
    ).withColumns(
        {
            "is_gap": F.lit(True),
            "size": F.lit(runs.capacity),
            "seats": F.lit(slots),
            "level": (F.col("id") - new_sequence_ids.start) * slots,
        }
    )
    depths = spark.createDataFrame(runs.with_depths(len(new_sequence_ids) * slots))
    rank = F.col("position") - F.col("first")
    level = F.col("depth") + F.when(F.col("is_gap"), rank * F.col("seats")).otherwise(
        -rank - 1
    )
    ranked = (
        state.filter(F.col("size") >= runs.shortest)
        .withColumn("range", F.shiftright("position", _ROW_BITS))
        .join(F.broadcast(depths), ["range", "size", "is_gap"])
        .select("id", "is_gap", "size", "seats", level.alias("level"))
    )
    levels = F.explode(F.sequence("level", F.col("level") + F.col("seats") - 1)).alias(
        "level"
    )
    return ranked.unionByName(empty_sequences).select("is_gap", "id", "size", levels)


def _match_pieces_to_gaps(brackets: DataFrame) -> DataFrame:
    """Return unmatched pieces, and gaps with their remaining size and assigned pieces (`taken`).

    Slots and pieces alternate within a level, which has at most one of each per size.
    """
    level_window = Window.partitionBy("level").orderBy(F.desc("size"), F.desc("is_gap"))
    gap_id = F.when(F.col("is_gap"), F.col("id"))
    previous_gap_id = F.lag(gap_id).over(level_window)
    matched = brackets.withColumn("sequence", F.coalesce(gap_id, previous_gap_id))
    in_sequence = F.col("sequence").isNotNull()
    is_assigned = in_sequence & ~F.col("is_gap")
    groups = matched.groupBy(
        in_sequence.alias("is_gap"), F.coalesce("sequence", "id").alias("id")
    )
    return groups.agg(
        (F.max("size") - F.sum(F.when(is_assigned, F.col("size")).otherwise(0))).alias(
            "size"
        ),
        F.collect_list(F.when(is_assigned, F.struct("id", "size"))).alias("taken"),
    )
