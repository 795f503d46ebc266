"""Exact top-k inner product search using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot, then range-partitioned
into shards (Jagadish et al., "iDistance"). A query first searches the shard nearest to its own key.
Its k-th score there is a lower bound (`floor`), and other shards are searched only if their
triangle-inequality upper bound reaches it. The choice of pivots affects pruning, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.columns import ColumnOrName
from spokemart.llm.annuli import Annuli, Shard, as_matrix, pivot_distances, norms
from spokemart.llm.corpus import (
    LONG_MIN,
    Batches,
    run_starts,
    broadcast_with_code,
    store,
)

# Pivots are fitted on at most MAX_PIVOTS * SAMPLES_PER_PIVOT vectors. The shard directory, which
# is broadcast with them, has at most MAX_PIVOTS + MAX_SHARDS rows of five numbers.
MAX_PIVOTS = 1024
SAMPLES_PER_PIVOT = 16
MAX_SHARDS = 1_000_000

# Target number of vector components per shard, and of distance matrix entries per block.
SHARD_NUMBERS = 4_000_000
_BLOCK_NUMBERS = 1_000_000

_KMEANS_ITERATIONS = 5


class _ShardDirectory(NamedTuple):
    """Routing metadata: the pivots and one bounding annulus per (shard, pivot) pair."""

    pivots: np.ndarray
    shard: np.ndarray
    annuli: Annuli


def quantize(embedding: ColumnOrName, scale: int = 256) -> Column:
    """Quantize each component x to the bigint floor(scale * x), or null if it is not finite."""

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    components_per_shard: int = SHARD_NUMBERS,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `embedding`. Scores are exact, except that they
    saturate at the bigint limits. Ties go to the smaller id, and vectors with the query's own id
    are excluded.

    Rows with a null id, vector or component are dropped. Short and empty vectors are zero-padded.
    Duplicate rows count as separate candidates or queries. Other columns are ignored. The result
    is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors.sparkSession
    vectors = store(_filter_valid_vectors(vectors))
    queries = store(
        _filter_valid_vectors(queries).withColumn(
            "query", F.monotonically_increasing_id()
        )
    )
    if not (num_vectors := vectors.count()):
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    max_dim = (
        vectors.union(queries.drop("query")).agg(F.max(F.size("embedding"))).first()[0]
    )
    pivots = _fit_pivots(vectors, min(isqrt(num_vectors), MAX_PIVOTS), max(max_dim, 1))
    num_shards = max(
        num_vectors * max_dim // components_per_shard + 1,
        spark.sparkContext.defaultParallelism,
    )
    index = _build_index(vectors, pivots, min(num_shards, MAX_SHARDS))
    directory = broadcast_with_code(spark, _build_shard_directory(index, pivots))

    routed_schema = (
        "vec_id long, embedding array<long>, query long, floor long, shard int"
    )
    queries = queries.withColumn("floor", F.lit(LONG_MIN))
    queries = store(
        queries.mapInArrow(partial(_route_to_nearest_shard, directory), routed_schema)
    )
    first_pass = store(_search(index, directory, queries, k))
    kth_scores = first_pass.groupBy("query").agg(
        F.when(F.count("*") == k, F.min("score")).alias("kth")
    )
    bounded = queries.join(kth_scores, "query", "left").withColumn(
        "floor", F.coalesce("kth", "floor")
    )
    rerouted = bounded.select(queries.columns).mapInArrow(
        partial(_route_to_candidate_shards, directory), routed_schema
    )
    second_pass = _search(index, directory, rerouted, k)
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    ranked = first_pass.union(second_pass).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>"))
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull())
    )


def _fit_pivots(vectors: DataFrame, num_pivots: int, dimensions: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations on the vectors with the smallest hashes."""
    sample_df = vectors.orderBy(F.xxhash64("vec_id", "embedding")).limit(
        num_pivots * SAMPLES_PER_PIVOT
    )
    sample = as_matrix(
        sample_df.toArrow()["embedding"].combine_chunks(), dimensions
    ).astype(float)
    pivots = sample[:num_pivots].copy()
    for _ in range(_KMEANS_ITERATIONS):
        blocks = np.array_split(sample, SAMPLES_PER_PIVOT)
        nearest = np.concatenate(
            [pivot_distances(block, pivots).argmin(axis=1) for block in blocks]
        )
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _build_index(vectors: DataFrame, pivots: np.ndarray, num_shards: int) -> DataFrame:
    """Materialize each vector with its (pivot, distance) key and `shard`.

    Range partitioning includes `vec_id` so that even identical keys can span several shards.
    """

    def add_index_keys(batches: Batches) -> Batches:
        for block, matrix in _iter_blocks(batches, pivots, len(pivots)):
            distances = pivot_distances(matrix, pivots)
            index_columns = [
                distances.argmin(axis=1),
                distances.min(axis=1),
                norms(matrix),
            ]
            names = [*block.column_names, "pivot", "distance", "norm"]
            yield pa.record_batch([*block.columns, *index_columns], names=names)

    schema = (
        "vec_id long, embedding array<long>, pivot long, distance double, norm double"
    )
    index = store(vectors.mapInArrow(add_index_keys, schema))
    index = index.repartitionByRange(num_shards, "pivot", "distance", "vec_id")
    return store(index.withColumn("shard", F.spark_partition_id()))


def _build_shard_directory(index: DataFrame, pivots: np.ndarray) -> _ShardDirectory:
    extents = index.groupBy("shard", "pivot").agg(
        F.min("distance"), F.max("distance"), F.max("norm")
    )
    shard_ids, *annuli = (
        x.to_numpy() for x in extents.toArrow().sort_by("shard").columns
    )
    return _ShardDirectory(pivots, shard_ids, Annuli(*annuli))


def _route_to_nearest_shard(directory: Broadcast, batches: Batches) -> Batches:
    """Assign each query to the `shard` nearest to its index key."""
    pivots, shard_ids, annuli = directory.value
    for block, matrix in _iter_blocks(batches, pivots, len(shard_ids)):
        distances = pivot_distances(matrix, pivots)
        nearest = (distances[:, annuli.pivot] + annuli.gaps(distances)).argmin(axis=1)
        yield block.append_column("shard", pa.array(shard_ids[nearest]))


def _route_to_candidate_shards(directory: Broadcast, batches: Batches) -> Batches:
    """Replicate each query to every other `shard` whose score upper bound reaches its `floor`."""
    pivots, shard_ids, annuli = directory.value
    starts = run_starts(shard_ids)
    for block, matrix in _iter_blocks(
        batches, pivots, len(shard_ids) + len(starts) * pivots.shape[1]
    ):
        upper_bounds = annuli.ceilings(matrix, pivot_distances(matrix, pivots))
        upper_bounds = np.maximum.reduceat(upper_bounds, starts, axis=1)
        lower_bounds, searched_shards = (
            block[name].to_numpy()[:, None] for name in ("floor", "shard")
        )
        rows, targets = (
            (upper_bounds >= lower_bounds) & (shard_ids[starts] != searched_shards)
        ).nonzero()
        replicated = block.drop_columns("shard").take(rows)
        yield replicated.append_column("shard", pa.array(shard_ids[starts][targets]))


def _search(
    index: DataFrame, directory: Broadcast, routed_queries: DataFrame, k: int
) -> DataFrame:
    """Return each query's top `k` matches in every shard it is routed to."""
    rows = index.unionByName(routed_queries, allowMissingColumns=True)
    rows = rows.repartitionById(int(directory.value.shard[-1]) + 1, "shard")
    rows = rows.sortWithinPartitions(F.asc_nulls_first("query"), "pivot", "distance")
    schema = "query long, query_id long, vec_id long, score long"
    return rows.mapInArrow(partial(_search_shard, directory, k), schema)


def _search_shard(directory: Broadcast, k: int, batches: Batches) -> Batches:
    """Buffer the shard's vectors, which sort first, then search them as the queries stream in."""
    pivots = directory.value.pivots
    vector_batches = []
    shard = None
    for batch in batches:
        if num_vectors := batch["query"].null_count:
            vector_batches.append(batch.slice(0, num_vectors))
        if num_vectors == batch.num_rows:
            continue
        shard = shard or Shard(pa.Table.from_batches(vector_batches), pivots)
        for block, matrix in _iter_blocks(
            [batch.slice(num_vectors)], pivots, len(shard.starts)
        ):
            query_ids = block["vec_id"].to_numpy()
            lower_bounds = block["floor"].to_numpy()
            rows, ids, scores = shard.search(matrix, query_ids, lower_bounds, k)
            columns = [block["query"].take(rows), query_ids[rows], ids, scores]
            yield pa.record_batch(
                columns, names=["query", "query_id", "vec_id", "score"]
            )


def _iter_blocks(
    batches: Batches, pivots: np.ndarray, values_per_row: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of bounded size, each paired with its embedding matrix."""
    rows_per_block = max(1, _BLOCK_NUMBERS // max(values_per_row, *pivots.shape))
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            block = batch.slice(start, rows_per_block)
            yield block, as_matrix(block["embedding"], pivots.shape[1])
