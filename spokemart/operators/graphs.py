"""Connected components and shortest paths on edge tables with bigint node ids.

Running one Spark job per hop would take hundreds of jobs on long chains. Instead, each task solves
its own subgraph locally, and shuffles only reconcile the results across subgraphs.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokemart.operators import array_tasks
from spokemart.operators.joins import lookup_join
from spokemart.storage.scratch import materialize

# A task uses about 100 bytes of memory per edge in its current chunk.
CHUNK_EDGES = 2_000_000

# Blocks are merged within ranges of 2^16 ids, which keeps the window partitions small.
_STRETCH_BITS = 16


def label_components(
    nodes: DataFrame, edges: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Label `nodes`, keyed by `id`, with their connected `component` over undirected `edges`.

    Each task contracts its edges (src, dst) into stars. Stars that share a node form the next,
    smaller graph. Choosing roots in a new random order each time makes the expected number of
    passes logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    levels = []
    for seed in count():
        contract = partial(array_tasks.contract_edges, chunk_edges, seed)
        stars = materialize(
            edges.select("src", "dst").mapInArrow(contract, "node long, root long")
        )
        levels.append(stars.groupBy("node").agg(F.min("root").alias("component")))
        overlaps = lookup_join(stars, levels[-1], ["node"]).filter(
            F.col("root") != F.col("component")
        )
        if overlaps.isEmpty():
            break
        symmetric = F.stack(F.lit(2), "root", "component", "component", "root").alias(
            "src", "dst"
        )
        # Co-locate each node's edges, while letting the rebalance split very high-degree nodes.
        edges = overlaps.select(symmetric).distinct().hint("rebalance", "src")
        edges = edges.sortWithinPartitions("src")

    labels = reduce(
        lambda coarse, fine: _relabel(fine, "component", coarse), reversed(levels)
    )
    return _relabel(nodes.withColumn("component", F.col("id")), "component", labels)


def shortest_distances(
    edges: DataFrame, sources: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Return each reachable `node` and its `distance` from the nearest source, with no hop limit.

    `edges` are directed and have `src`, `dst`, a non-negative integer `cost` and a bigint `block`;
    `sources` have `node` and the `block` of their outgoing edges. A block must fit in one task.
    Each pass recomputes only the blocks where a boundary node's distance improved, so the number of
    passes depends on how often a shortest path crosses blocks. To reduce crossings, blocks with
    consecutive ids, which should be adjacent, are merged up to about `chunk_edges` edges.
    """
    edges = materialize(
        edges.select("block", "src", "dst", F.col("cost").cast("bigint"))
    )
    mapping = materialize(_plan_block_merges(edges, chunk_edges))
    edges = _relabel(edges, "block", mapping)
    sources = _relabel(sources, "block", mapping)
    boundary_nodes = _find_boundary_nodes(edges)
    pass_results = [materialize(distances_within_blocks(edges, sources))]
    while True:
        boundary_nodes = materialize(
            _relax_boundary_nodes(boundary_nodes, pass_results[-1])
        )
        frontier = boundary_nodes.filter("improved")
        if frontier.isEmpty():
            distances = reduce(DataFrame.union, pass_results)
            return distances.groupBy("node").agg(F.min("distance").alias("distance"))
        active_edges = edges.join(
            frontier.select("block").distinct(), "block", "left_semi"
        )
        pass_results.append(
            materialize(_compute_block_distances(active_edges, frontier))
        )


def distances_within_blocks(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run the first pass of `shortest_distances`, which suffices if no path leaves its block."""
    return _compute_block_distances(
        edges, sources.withColumn("known", F.lit(0).cast("bigint"))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Remap `column` using the (old, new) pairs in `mapping`, leaving other values unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "into"), [column], "left")
    return joined.withColumn(column, F.coalesce("into", column)).drop("into")


def _plan_block_merges(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Group consecutive blocks into task-sized chunks and map each to its chunk's first block."""
    range_window = Window.partitionBy("stretch").orderBy("block")
    edges_before = F.sum("count").over(range_window) - F.col("count")
    return (
        edges.groupBy("block")
        .count()
        .withColumn("stretch", F.shiftright("block", _STRETCH_BITS))
        .withColumn("chunk", F.floor(edges_before / chunk_edges))
        .select(
            "block",
            F.min("block").over(Window.partitionBy("stretch", "chunk")).alias("into"),
        )
    )


def _compute_block_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute distances within each block from its sources, each a `node` at a `known` distance."""
    seed_edges = sources.select(
        "block", F.col("node").alias("dst"), F.col("known").alias("cost")
    )
    blocks = edges.unionByName(seed_edges, allowMissingColumns=True).groupBy("block")
    return blocks.applyInArrow(
        array_tasks.relax_block, "block long, node long, distance long"
    )


def _find_boundary_nodes(edges: DataFrame) -> DataFrame:
    """Return the (node, block) pairs where a path can enter the block from another block."""
    endpoints = F.stack(F.lit(2), "src", F.lit(True), "dst", F.lit(False)).alias(
        "node", "leaves"
    )
    return (
        edges.select("block", endpoints)
        .groupBy("node", "block")
        .agg(F.bool_or("leaves").alias("leaves"))
        .withColumn("blocks", F.count("*").over(Window.partitionBy("node")))
        .filter(F.col("leaves") & (F.col("blocks") > 1))
        .select("node", "block", F.lit(None).cast("bigint").alias("known"))
    )


def _relax_boundary_nodes(boundary_nodes: DataFrame, distances: DataFrame) -> DataFrame:
    """Update boundary node distances, flagging those that another block `improved`."""
    shortest = distances.groupBy("node").agg(F.min("distance").alias("best"))
    joined = boundary_nodes.join(distances, ["node", "block"], "left").join(
        shortest, "node", "left"
    )
    global_min = F.least("known", "best")
    block_min = F.least("known", "distance")
    improved = ~global_min.eqNullSafe(block_min)
    return joined.select(
        "node", "block", improved.alias("improved"), global_min.alias("known")
    )
