"""Exact substring deduplication using suffix arrays over shards of the corpus.

Text is partitioned so that identical windows land in the same shard (see `anchors`). Each shard
builds a suffix array by induced sorting and groups identical windows by longest common prefix
(LCP). A window is removed if its group contains a smaller document id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.columns import prevent_inlining
from spokemart.llm.anchors import split_into_anchor_runs, find_candidate_ranges
from spokemart.llm.corpus import (
    LONG_MAX,
    join_by_document_key,
    document_key,
    flatten_binary_array,
    group_by_partition_id,
    concat_ranges,
    run_starts,
    store,
    unwrap_rows,
    utf8_bytes,
)
from spokemart.llm.induced_sort import permuted_lcp, build_suffix_array

# Sorting a shard takes about 80 bytes of memory per input byte.
SHARD_BYTES = 1_500_000

_FOUND = "key binary, doc_id long, start long, end long, piece binary"


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the documents with their duplicate `spans` and the remaining bytes in `kept`.

    A byte of the UTF-8 text is removed if it is part of a `min_bytes`-byte substring that also
    occurs in an input document with a smaller `doc_id`. `spans` holds the maximal removed ranges as
    (start, end) byte offsets, end exclusive. A span may split a multi-byte character, in which case
    `kept_text` has U+FFFD at that position.

    Null text is treated as empty. Long texts are searched in pieces and never truncated. Rows with
    the same id are not deduplicated against each other, and each gets its own result. Rows with a
    null id are kept but excluded from matching. The three result columns overwrite input columns of
    the same name; all others pass through. Empty input produces an empty result.
    """
    rows = join_by_document_key(
        docs, store(find_duplicate_spans(docs, min_bytes, shard_bytes))
    )
    rows = rows.withColumn("spans", F.coalesce("spans", F.array()))
    rows = rows.withColumn("bytes", prevent_inlining(utf8_bytes("row.text")))
    segments = F.zip_with(
        F.array_prepend("spans.end", F.lit(0).cast("long")),
        F.array_append("spans.start", F.length("bytes").cast("long")),
        lambda start, end: F.substring("bytes", start + 1, end - start).cast("string"),
    )
    deduped = F.array_join(segments, "")
    return unwrap_rows(
        rows,
        spans=F.col("spans"),
        kept=deduped.cast("binary"),
        kept_text=F.make_valid_utf8(deduped),
    )


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the `key` and `spans` of each document that `remove_duplicate_spans` would change."""
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    texts = docs.select(
        document_key(), F.col("doc_id").cast("long"), utf8_bytes("text").alias("text")
    )
    texts = texts.filter(F.col("doc_id").isNotNull())
    ranges = find_candidate_ranges(texts.drop("key"), min_bytes, 4 * shard_bytes)
    first_pass = store(
        _search(
            _extract_sharded_pieces(texts, ranges, min_bytes, shard_bytes), min_bytes
        )
    )
    unresolved = first_pass.filter(F.col("piece").isNotNull()).drop("end")
    second_pass = _search(
        _reshard_unresolved_windows(unresolved, min_bytes, shard_bytes), min_bytes
    )
    return _merge_spans(first_pass.filter(F.col("piece").isNull()).union(second_pass))


def _extract_sharded_pieces(
    texts: DataFrame, ranges: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Extract each candidate range as a `piece` and assign its `shard` by hashing its `home` key.

    Skewed keys, caused by heavily duplicated passages, are salted across several shards and
    flagged as `split`.
    """
    ranges = ranges.withColumn("size", F.col("stop") - F.col("start") + window - 1)
    num_shards = (ranges.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    salt_counts = ranges.groupBy("home").agg(
        F.ceil(F.sum("size") / (shard_bytes / 4)).alias("parts")
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), "parts")
    piece_spec = F.struct(
        "start",
        "size",
        F.pmod(F.xxhash64("home", salt), F.lit(num_shards)).alias("shard"),
        salt.isNotNull().alias("split"),
    )
    joined = ranges.join(store(salt_counts.filter(F.col("parts") > 1)), "home", "left")
    specs_by_doc = joined.groupBy("doc_id").agg(
        F.collect_list(piece_spec).alias("cuts")
    )
    pieces = F.transform(
        "cuts",
        lambda x: x.withField("piece", F.substring("text", x["start"] + 1, x["size"])),
    )
    pieces = texts.join(specs_by_doc, "doc_id").select(
        "key", "doc_id", F.inline_outer(pieces)
    )
    return pieces.filter(F.length("piece") >= window)


def _reshard_unresolved_windows(
    unresolved: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Reshard windows that had no earlier match within their shard of a salted key.

    Runs of windows are partitioned by anchor. If an anchor is still skewed, its runs are exploded
    into single windows and partitioned by content hash. Identical windows have the same anchor, so
    they land in the same shard either way.
    """
    runs = store(split_into_anchor_runs(unresolved, window))
    anchor_sizes = runs.groupBy("anchor").agg(F.sum(F.length("piece")).alias("crowd"))
    joined = runs.join(
        store(anchor_sizes.filter(F.col("crowd") > shard_bytes / 4)), "anchor", "left"
    )
    is_skewed = F.isnotnull("crowd")
    num_windows = F.length("piece") - window + 1
    size = F.when(is_skewed, num_windows * window).otherwise(F.length("piece"))
    num_shards = (joined.agg(F.sum(size)).first()[0] or 0) // shard_bytes + 1

    piece = F.substring("piece", F.col("skip") + 1, window)
    offsets = F.explode(F.sequence(F.lit(0), num_windows - 1))
    exploded = joined.filter(is_skewed).withColumn("skip", offsets)
    exploded = exploded.withColumns(
        {
            "start": F.col("start") + F.col("skip"),
            "piece": piece,
            "anchor": F.xxhash64(piece),
        }
    )
    pieces = joined.filter(~is_skewed).unionByName(exploded.drop("skip"))
    shard = F.pmod(F.xxhash64("anchor"), F.lit(num_shards))
    return pieces.withColumns({"shard": shard, "split": F.lit(False)})


def _search(pieces: DataFrame, window: int) -> DataFrame:
    """Find duplicate spans per shard, and return unresolved spans with a non-null `piece`."""

    def search_shard(shard: pa.Table) -> pa.Table:
        encoded = shard["piece"].combine_chunks().dictionary_encode()
        text, offsets = flatten_binary_array(encoded.dictionary)
        piece_ids = encoded.indices.to_numpy()
        doc_ids = shard["doc_id"].to_numpy()
        window_counts = np.diff(offsets) - window + 1
        piece_owners = np.full(len(window_counts), LONG_MAX)
        np.minimum.at(piece_owners, piece_ids, doc_ids)
        owners = np.full(len(text), LONG_MAX)
        owners[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
            piece_owners, window_counts
        )
        owners = _min_owner_per_window(text, owners, window)

        rows = np.repeat(np.arange(len(piece_ids)), window_counts[piece_ids])
        positions = concat_ranges(offsets[piece_ids], window_counts[piece_ids])
        is_duplicate = owners[positions] < doc_ids[rows]
        runs = run_starts(rows, is_duplicate)
        sizes = np.diff(runs, append=len(rows)) + window - 1
        should_emit = is_duplicate[runs] | shard["split"].to_numpy()[rows[runs]]
        runs, sizes = runs[should_emit], sizes[should_emit]
        rows, positions = rows[runs], positions[runs]
        starts = shard["start"].to_numpy()[rows] + positions - offsets[piece_ids[rows]]
        unresolved = [
            None if removed else text[position : position + size].tobytes()
            for removed, position, size in zip(is_duplicate[runs], positions, sizes)
        ]
        columns = [shard["key"].take(rows), doc_ids[rows], starts, starts + sizes]
        names = ["key", "doc_id", "start", "end", "piece"]
        return pa.table([*columns, pa.array(unresolved, pa.binary())], names=names)

    pieces = pieces.select("shard", "key", "doc_id", "start", "split", "piece")
    return group_by_partition_id(pieces, "shard").applyInArrow(search_shard, _FOUND)


def _min_owner_per_window(
    text: np.ndarray, owners: np.ndarray, window: int
) -> np.ndarray:
    """Return, for each position, the smallest owner (document id) among identical windows."""
    suffix_array = build_suffix_array(text)
    group_starts = (permuted_lcp(text, suffix_array)[suffix_array] < window).nonzero()[
        0
    ]
    group_mins = np.minimum.reduceat(owners[suffix_array], group_starts)
    min_owners = np.empty_like(owners)
    min_owners[suffix_array] = np.repeat(
        group_mins, np.diff(group_starts, append=len(suffix_array))
    )
    return min_owners


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("is_apart").over(window_spec))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
