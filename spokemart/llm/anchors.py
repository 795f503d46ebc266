"""Find the text ranges that must be co-located in a shard to detect every duplicate substring.

A *window* is a substring of the minimum duplicate length, and its *anchor* (minimizer) is the
smallest hash of its n-grams. Equal windows have equal anchors, and adjacent windows usually do.
Windows whose anchor occurs in only one document cannot be cross-document duplicates. All others get
a *home*, the block where their anchor first occurs, which keeps a duplicated passage together.
This step does not shuffle any text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.llm.corpus import (
    Batches,
    flatten_binary_array,
    group_by_partition_id,
    run_starts,
    store,
)
from spokemart.llm.induced_sort import sliding_uint64_view

# Maximum number of hot anchors (too frequent for a single task) to broadcast; 16 bytes each.
MAX_HOT_ANCHORS = 2_000_000

# A run is a series of up to 128 consecutive windows with the same anchor.
_RUN_DTYPE = np.dtype(
    [
        ("anchor", "<u4"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "u1"),
        ("crowded", "?"),
    ]
)
_CANDIDATE_RANGES_SCHEMA = "doc_id long, start int, stop int, home long"
_CUTS_SCHEMA = "cuts array<struct<skip: int, windows: int, anchor: long>>"
_LONGEST_RUN = 128
_HASHED_AT_ONCE = 1 << 15
_SIGHTINGS = 16
_HOME_BITS, _STRETCH_BITS = 10, 12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_ranges(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return candidate cross-document duplicate windows as `doc_id`, `start`, `stop` and `home`.

    `start` and `stop` bound the windows' starting byte offsets. Equal windows always share a home.
    Each task processes the anchors for about `bucket_bytes` of the binary `text` column.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(total_bytes // bucket_bytes, spark.sparkContext.defaultParallelism)
    min_frequency = max(bucket_bytes // 64, total_bytes // MAX_HOT_ANCHORS)
    hot_anchors_bc = spark.sparkContext.broadcast(
        _find_hot_anchors(texts, window, min_frequency)
    )

    def find_shared_runs(bucket: pa.Table) -> pa.Table:
        return _filter_shared_runs(bucket, hot_anchors_bc.value[1])

    bucketed_runs = texts.mapInArrow(
        partial(_bucket_runs, window, buckets, hot_anchors_bc),
        "bucket long, runs binary",
    )
    runs = group_by_partition_id(bucketed_runs, "bucket").applyInArrow(
        find_shared_runs, _CANDIDATE_RANGES_SCHEMA
    )
    sorted_runs = runs.repartition("doc_id").sortWithinPartitions("doc_id", "start")
    return store(sorted_runs.mapInArrow(_merge_adjacent_runs, _CANDIDATE_RANGES_SCHEMA))


def split_into_anchor_runs(pieces: DataFrame, window: int) -> DataFrame:
    """Split each `piece`, located at offset `start`, into runs of windows sharing a long `anchor`.

    Long anchors distinguish most windows that share a common passage but differ around it.
    """

    def append_cuts(batches: Batches) -> Batches:
        for batch in batches:
            row_ids = np.arange(batch.num_rows + 1)
            indexed_batch = pa.record_batch(
                {"doc_id": row_ids[:-1], "text": batch["piece"]}
            )
            anchors, runs = _runs(indexed_batch, window, long=True)
            fields = [runs["start"].copy(), runs["windows"].astype(np.int32), anchors]
            cuts = pa.StructArray.from_arrays(fields, ["skip", "windows", "anchor"])
            offsets = runs["doc_id"].searchsorted(row_ids).astype(np.int32)
            yield batch.append_column("cuts", pa.ListArray.from_arrays(offsets, cuts))

    pieces_with_cuts = pieces.mapInArrow(
        append_cuts, f"{pieces.schema.toDDL()}, {_CUTS_SCHEMA}"
    )
    run_columns = {
        "start": F.col("start") + F.col("skip"),
        "piece": F.substring("piece", F.col("skip") + 1, F.col("windows") + window - 1),
    }
    return (
        pieces_with_cuts.select("*", F.inline("cuts"))
        .withColumns(run_columns)
        .select(*pieces.columns, "anchor")
    )


def _find_hot_anchors(
    texts: DataFrame, window: int, min_frequency: int
) -> list[np.ndarray]:
    """Return sorted anchors estimated to occur at least `min_frequency` times, and their homes.

    Sampling only affects load balancing: the final result is the same whichever anchors it selects.
    """

    def emit_occurrences(batches: Batches) -> Batches:
        for batch in batches:
            anchors, runs = _runs(batch, window)
            yield pa.record_batch({"anchor": anchors, "home": _home_block_ids(runs)})

    sample_modulus = max(1, min_frequency // _SIGHTINGS)
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0)
    anchor_counts = sample.mapInArrow(
        emit_occurrences, "anchor long, home long"
    ).groupBy("anchor")
    anchor_counts = anchor_counts.agg(
        F.count("*").alias("times"), F.min("home").alias("home")
    )
    hot_anchors = store(anchor_counts.filter(F.col("times") >= _SIGHTINGS))
    if hot_anchors.count() > MAX_HOT_ANCHORS:
        hot_anchors = hot_anchors.orderBy(F.desc("times")).limit(MAX_HOT_ANCHORS)
    sorted_anchors = hot_anchors.toArrow().sort_by("anchor")
    return [sorted_anchors[name].to_numpy() for name in ("anchor", "home")]


def _bucket_runs(
    window: int, buckets: int, crowded: Broadcast, batches: Batches
) -> Batches:
    """Pack each batch's runs into one row per bucket.

    Runs with hot anchors are bucketed by `doc_id` instead of by anchor to avoid skew.
    """
    hot_anchors = crowded.value[0]
    for batch in batches:
        anchors, runs = _runs(batch, window)
        bucket_ids = (anchors >> 32) % buckets
        if hot_anchors.size:
            hot_indices = hot_anchors.searchsorted(anchors) % len(hot_anchors)
            runs["crowded"] = hot_anchors[hot_indices] == anchors
            runs["anchor"] = np.where(runs["crowded"], hot_indices, runs["anchor"])
            bucket_ids = np.where(
                runs["crowded"],
                (_multiplicative_hash(runs["doc_id"]) >> 32) % buckets,
                bucket_ids,
            )
        order = bucket_ids.astype(np.min_scalar_type(buckets)).argsort(kind="stable")
        bucket_ids, rows = (
            bucket_ids[order],
            runs.view(np.uint8).reshape(-1, _RUN_DTYPE.itemsize)[order],
        )
        bucket_starts = run_starts(bucket_ids)
        # Transpose into byte planes, in which most fields compress to almost nothing.
        packed = [part.T.tobytes() for part in np.split(rows, bucket_starts)[1:]]
        yield pa.record_batch(
            {"bucket": bucket_ids[bucket_starts], "runs": pa.array(packed, pa.binary())}
        )


def _filter_shared_runs(bucket: pa.Table, hot_anchor_homes: np.ndarray) -> pa.Table:
    """Return the runs in a bucket whose anchor is hot or occurs in more than one document."""
    byte_planes = [
        np.frombuffer(x.as_buffer(), np.uint8).reshape(_RUN_DTYPE.itemsize, -1)
        for x in bucket["runs"]
    ]
    runs = np.ascontiguousarray(np.hstack(byte_planes).T).view(_RUN_DTYPE).ravel()
    runs = runs[(2 * runs["anchor"].astype(np.int64) + runs["crowded"]).argsort()]
    group_starts = run_starts(runs["anchor"], runs["crowded"])
    group_sizes = np.diff(group_starts, append=len(runs))
    min_doc_ids, max_doc_ids = (
        ufunc.reduceat(runs["doc_id"], group_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    homes = np.repeat(
        np.minimum.reduceat(_home_block_ids(runs), group_starts), group_sizes
    )
    homes[runs["crowded"]] = hot_anchor_homes[runs["anchor"][runs["crowded"]]]
    is_shared = np.repeat(min_doc_ids < max_doc_ids, group_sizes) | runs["crowded"]
    runs = runs[is_shared]
    stops = runs["start"] + runs["windows"]
    columns = [runs["doc_id"].copy(), runs["start"].copy(), stops, homes[is_shared]]
    return pa.table(columns, names=["doc_id", "start", "stop", "home"])


def _merge_adjacent_runs(batches: Batches) -> Batches:
    """Merge adjacent runs with the same home into ranges of at most a few kilobytes."""
    for batch in batches:
        doc_id, start, stop, home = (column.to_numpy() for column in batch.columns)
        island_ids = (start > np.roll(stop, 1)).cumsum()
        group_starts = run_starts(doc_id, home, start >> _STRETCH_BITS, island_ids)
        yield batch.take(group_starts).set_column(
            2, "stop", pa.array(np.maximum.reduceat(stop, group_starts))
        )


def _runs(
    batch: pa.RecordBatch, window: int, long: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full 64-bit anchors and their runs, covering all windows in a batch of texts."""
    content, offsets = flatten_binary_array(batch["text"])
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = is_boundary[stops] = is_boundary[::_LONGEST_RUN] = True
    padded = np.append(content, np.zeros(window, np.uint8))
    anchor_chunks = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(content), _HASHED_AT_ONCE):
        boundaries = is_boundary[:-1][chunk_start : chunk_start + _HASHED_AT_ONCE]
        anchors = _compute_anchors(
            padded[chunk_start : chunk_start + len(boundaries) + window - 1],
            window,
            long,
        )
        boundaries[1:] |= anchors[1:] != anchors[:-1]
        anchor_chunks.append(anchors[boundaries])
    boundaries = is_boundary.nonzero()[0]
    row_ids = offsets.searchsorted(boundaries[:-1], "right") - 1
    is_full_window = boundaries[:-1] < stops[row_ids]
    anchors = _multiplicative_hash(np.concatenate(anchor_chunks)[is_full_window])
    row_ids = row_ids[is_full_window]
    runs = np.zeros(len(anchors), _RUN_DTYPE)
    runs["anchor"], runs["doc_id"] = anchors, batch["doc_id"].to_numpy()[row_ids]
    runs["start"], runs["windows"] = (
        boundaries[:-1][is_full_window] - offsets[row_ids],
        np.diff(boundaries)[is_full_window],
    )
    return anchors, runs


def _compute_anchors(text: np.ndarray, window: int, long: bool) -> np.ndarray:
    """Compute the anchor (minimum n-gram hash) of every window.

    N-grams span about two thirds of a window, so they rarely repeat by chance. With `long`, they
    span about four fifths.
    """
    words = sliding_uint64_view(text).copy()
    words_per_ngram = max(1, window // (10 if long else 12))
    hashes = np.zeros(len(text) - 8 * words_per_ngram + 1, np.uint64)
    for word_index in range(words_per_ngram):
        hashes += words[8 * word_index : 8 * word_index + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    span = 1
    ngrams_per_window = window - 8 * words_per_ngram + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _multiplicative_hash(values: np.ndarray) -> np.ndarray:
    return (values.astype(np.uint64) * _HASH_MULTIPLIER).view(np.int64)


def _home_block_ids(runs: np.ndarray) -> np.ndarray:
    """Return the id of the 1 KiB document block in which each run starts."""
    return runs["doc_id"] * (2 ** (31 - _HOME_BITS) + 1) + (runs["start"] >> _HOME_BITS)
