"""Near-duplicate document detection using SimHash and pivot distance tables.

Each fingerprint is represented by its Hamming distances to a set of pivots. By the triangle
inequality, the difference in any one coordinate is a lower bound on the distance between two
fingerprints, so pairs are pruned by their largest coordinate difference before exact comparison.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.llm.corpus import (
    Batches,
    document_key,
    concat_ranges,
    store,
    unwrap_rows,
    utf8_bytes,
    wrap_rows,
)
from spokemart.operators.array_tasks import contract_edges
from spokemart.operators.graphs import label_components
from spokemart.operators.joins import lookup_join
from spokemart.operators.ranking import first_per_key

BITS, HASH_SEED, PIVOTS = 64, 42, 32

# Maximum number of distinct fingerprints per distance table.
SHARD_ROWS = 20_000

# Above this distance, sharding would replicate fingerprints faster than it partitions them.
MAX_HAMMING_DISTANCE = 10

_PROBES_AT_ONCE, _LINKS_AT_ONCE = 64, 500_000
_LINKS_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each document's `key`, `doc_id`, `fingerprint`, `component_id` and `first_key`.

    Documents are connected if their fingerprints are within Hamming distance `max_bits`, with no
    false negatives. `component_id` is the smallest id in the connected component, and `first_key`
    the smallest key. Exact duplicates are never expanded into pairs.

    Null or blank texts have fingerprint zero and are matched normally. Texts are read in full.
    Duplicate rows are each returned. Rows with null ids are matched too; `component_id` is null only
    if all ids in the group are. Extra columns are ignored, and empty input returns an empty result.
    """
    fingerprints = store(compute_fingerprints(docs, shingle_words))
    vertices = store(
        fingerprints.groupBy(F.col("fingerprint").alias("id")).agg(
            F.min("doc_id").alias("doc_id"), F.min("key").alias("key")
        )
    )
    edges = build_spanning_edges(
        vertices.select(F.col("id").alias("fingerprint")), max_bits, shard_rows
    )
    # Two Python UDFs in one task would double the Python workers each executor keeps alive.
    labelled = store(label_components(vertices, store(edges)))
    representatives = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min("key").alias("first_key")
    )
    members = labelled.select(F.col("id").alias("fingerprint"), "component")
    grouped = lookup_join(
        fingerprints,
        lookup_join(members, representatives, ["component"]),
        ["fingerprint"],
    )
    return grouped.select(*fingerprints.columns, "component_id", "first_key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken by the text hash, then by the full row
    hash, and identical rows are deduplicated.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    representative_keys = groups.select(F.col("first_key").alias("key")).distinct()
    tie_breaker = F.xxhash64(F.col("row").cast("string"))
    deduplicated = first_per_key(
        wrap_rows(docs, document_key()), ["key"], [tie_breaker]
    )
    # Keys are no longer skewed, so a plain join is enough, and it reuses the ranking's shuffle.
    return unwrap_rows(deduplicated.join(representative_keys, "key"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's `key`, `doc_id` and 64-bit SimHash `fingerprint` (a signed bigint).

    A bit is set if it is set in the XXH64 of over half the shingles, including duplicates. Only
    ASCII letters are lowercased, and a text shorter than `shingle_words` is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    texts = docs.select(
        document_key(), F.col("doc_id").cast("long"), utf8_bytes("text").alias("text")
    )
    schema = "key binary, doc_id long, fingerprint long"
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)


def build_spanning_edges(
    fingerprints: DataFrame, max_bits: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Build (src, dst) edges spanning each connected component of distinct `fingerprint` values."""
    if not 0 <= max_bits <= MAX_HAMMING_DISTANCE or shard_rows < 2**max_bits:
        raise ValueError(
            f"max_bits must be 0 to {MAX_HAMMING_DISTANCE}, and shard_rows 2^max_bits or more."
        )

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        pairs = find_close_pairs(shard["fingerprint"].to_numpy(), max_bits)
        return pa.Table.from_batches(
            contract_edges(_LINKS_AT_ONCE, 0, pairs), _LINKS_SCHEMA
        )

    shards = _shard_fingerprints(fingerprints, max_bits, shard_rows).groupBy("shard")
    return shards.applyInArrow(build_shard_edges, "node long, root long").toDF(
        "src", "dst"
    )


def find_close_pairs(fingerprints: np.ndarray, max_bits: int) -> Batches:
    """Yield one shard's (src, dst) fingerprint pairs within Hamming distance `max_bits`.

    The sorted distance table forms a tree with one level per pivot. Each search visits only
    branches within `max_bits` of its own coordinate, pruning most pairs without comparing them.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(0, 2**BITS, PIVOTS, np.uint64)
    distances = np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )
    # The effective branching factor is about six, so this depth gives one or two rows per leaf.
    depth = 1 + int(np.log(len(fingerprints)) / np.log(6))
    order = np.lexsort(distances[:, :depth].T[::-1])
    fingerprints = fingerprints[order]
    distances = distances[order]
    levels, leaf_bounds = _build_pivot_tree(distances[:, :depth], max_bits)
    search_offsets = np.arange(2 * max_bits + 1)

    for start in range(0, len(fingerprints), _PROBES_AT_ONCE):
        left = np.arange(start, min(start + _PROBES_AT_ONCE, len(fingerprints)))
        nodes = np.zeros_like(left)
        for pivot, children in enumerate(levels):
            next_nodes = children[
                nodes[:, None], distances[left, pivot, None] + search_offsets
            ]
            left = left[(next_nodes >= 0).nonzero()[0]]
            nodes = next_nodes[next_nodes >= 0]
        candidate_starts = np.maximum(leaf_bounds[nodes], left + 1)
        candidate_counts = np.maximum(leaf_bounds[nodes + 1] - candidate_starts, 0)
        left = np.repeat(left, candidate_counts)
        right = concat_ranges(candidate_starts, candidate_counts)
        passes_pivot_filter = (
            np.abs(distances[left] - distances[right]).max(axis=1) <= max_bits
        )
        src = fingerprints[left[passes_pivot_filter]]
        dst = fingerprints[right[passes_pivot_filter]]
        is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_bits
        yield pa.record_batch({"src": src[is_match], "dst": dst[is_match]})


def _build_pivot_tree(
    distances: np.ndarray, padding: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-level child ids by node and padded distance (-1 if none), and leaf row bounds."""
    levels, width = [], BITS + 1 + 2 * padding
    nodes = np.zeros(len(distances), np.int64)
    for column in distances.T:
        children = np.full((nodes[-1] + 1, width), -1, np.int32)
        slots, nodes = np.unique(nodes * width + column + padding, return_inverse=True)
        children.flat[slots] = np.arange(len(slots))
        levels.append(children)
    return levels, nodes.searchsorted(np.arange(nodes[-1] + 2))


def _shard_fingerprints(
    fingerprints: DataFrame, max_bits: int, shard_rows: int
) -> DataFrame:
    """Replicate fingerprints into bounded-size shards so that every close pair shares a shard.

    Close fingerprints match exactly under at least one of `max_bits + 1` disjoint masks. Oversized
    shards, such as those from a large near-duplicate cluster, are resharded with new masks.
    """
    pending = fingerprints.withColumns(
        {"shard": F.lit(0), "count": F.lit(fingerprints.count())}
    )
    fingerprint, completed = F.col("fingerprint"), []
    for depth in count():
        num_buckets = F.ceil(2 * F.col("count") / shard_rows)
        shard_ids = [
            F.xxhash64(
                "shard",
                mask,
                F.pmod(F.xxhash64(mask.bitwiseAND(fingerprint)), num_buckets),
            )
            for mask in map(F.lit, _random_bit_masks(max_bits + 1, depth))
        ]
        sharded = pending.select(
            "fingerprint", F.explode(F.array(*shard_ids)).alias("shard")
        )
        oversized_shards = store(
            sharded.groupBy("shard").count().filter(F.col("count") > shard_rows)
        )
        completed.append(sharded.join(oversized_shards, "shard", "left_anti"))
        if oversized_shards.isEmpty():
            return reduce(DataFrame.union, completed)
        pending = store(sharded.join(oversized_shards, "shard"))


def _random_bit_masks(num_masks: int, seed: int) -> list[int]:
    bits = np.int64(1) << np.random.default_rng(seed).permutation(BITS)
    return [
        int(np.bitwise_or.reduce(chunk)) for chunk in np.array_split(bits, num_masks)
    ]


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = [
            _compute_fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])
