"""NumPy kernels that operators run inside Spark tasks, each on a chunk of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def contract_edges(chunk_edges: int, seed: int, batches: Batches) -> Batches:
    """Contract each chunk of (src, dst) edges into one (node, root) row per node.

    The root is the node with the lowest seeded hash in its connected component within the chunk.
    """
    for chunk in _rebatch_by_size(batches, chunk_edges):
        endpoints = np.stack([chunk["src"].to_numpy(), chunk["dst"].to_numpy()])
        nodes, inverse = np.unique(endpoints, return_inverse=True)
        hash_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
        )
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[inverse].reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            # Union-find: link each edge's higher endpoint to its lower one, then compress paths.
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})


def relax_block(block: pa.Table) -> pa.Table:
    """Compute shortest distances in one block. Sources are encoded as edges with a null `src`."""
    is_source = block["src"].is_null()
    sources = block.filter(is_source)
    edges = block.drop_null().sort_by("src")
    nodes = np.union1d(edges["src"].to_numpy(), block["dst"].to_numpy())
    src, dst = (
        nodes.searchsorted(edges[column].to_numpy()) for column in ("src", "dst")
    )
    cost = edges["cost"].to_numpy()
    edge_offsets = src.searchsorted(np.arange(len(nodes) + 1))

    infinity = np.iinfo(np.int64).max
    distance = np.full(len(nodes), infinity)
    frontier = nodes.searchsorted(sources["dst"].to_numpy())
    tentative = sources["cost"].to_numpy()
    while frontier.size:
        np.minimum.at(distance, frontier, tentative)
        frontier = np.unique(frontier)
        out_edges = _concat_ranges(edge_offsets[frontier], edge_offsets[frontier + 1])
        out_edges = out_edges[
            distance[src[out_edges]] + cost[out_edges] < distance[dst[out_edges]]
        ]
        frontier = dst[out_edges]
        tentative = distance[src[out_edges]] + cost[out_edges]

    reached = distance < infinity
    block_ids = pa.repeat(block["block"][0], int(reached.sum()))
    return pa.table(
        {"block": block_ids, "node": nodes[reached], "distance": distance[reached]}
    )


def cluster_group(order_col: str, iterations: int, group: pa.Table) -> pa.Table:
    """Run Lloyd's k-means on one group's x, y and z, adding `cluster` and `cluster_size`."""
    group = group.sort_by(order_col)
    points = np.column_stack([group[axis].to_numpy() for axis in "xyz"])
    num_clusters = group["clusters"][0].as_py()
    centres = points[np.arange(num_clusters) * len(points) // num_clusters]
    for _ in range(iterations):
        labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        sizes = np.bincount(labels, minlength=num_clusters)
        for cluster in sizes.nonzero()[0]:
            centres[cluster] = points[labels == cluster].mean(axis=0)
    clustered = group.append_column("cluster", pa.array(labels, pa.int32()))
    return clustered.append_column("cluster_size", pa.array(sizes[labels]))


def trailing_medians(span_us: int, batches: Batches) -> Batches:
    """Add a rolling count (`history`) and `median` to rows sorted by series, then by time."""
    for chunk in _rebatch_by_series(batches):
        # Concatenate the series on one timeline, separated by gaps longer than the window.
        deltas = np.diff(chunk["_time_us"].to_numpy(), prepend=0)
        timeline = np.where(chunk["_starts"].to_numpy(), span_us + 1, deltas).cumsum()
        values = pd.Series(chunk["_value"].to_numpy(), index=pd.to_timedelta(timeline))
        window = values.rolling(pd.Timedelta(span_us), closed="left")
        window_counts = np.arange(len(timeline)) - timeline.searchsorted(
            timeline - span_us
        )
        chunk = chunk.append_column("history", pa.array(window_counts))
        yield from chunk.append_column("median", pa.array(window.median())).to_batches()


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, end) into one array."""
    lengths = ends - starts
    return np.repeat(ends - lengths.cumsum(), lengths) + np.arange(lengths.sum())


def _rebatch_by_size(batches: Batches, target_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of fewer than `2 * target_rows` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, target_rows):
            buffer.append(batch.slice(start, target_rows))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= target_rows:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _rebatch_by_series(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches so that no series is split across tables."""
    buffer = []
    for batch in batches:
        starts = batch["_starts"].to_numpy(zero_copy_only=False).nonzero()[0]
        if starts.size and (buffer or starts[-1]):
            yield pa.Table.from_batches([*buffer, batch.slice(0, starts[-1])])
            buffer, batch = [], batch.slice(starts[-1])
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def covered_areas(
    radius: float, height: float, strips: int, batches: Batches
) -> Batches:
    """Replace each tile's `centres` with the unit-sphere `area` their discs cover in that tile.

    A tile is one degree of longitude wide and spans `strips` latitude strips, from strip `top`
    southwards. A centre lies `from_pole` radians south of the north pole and `from_edge` degrees
    east of the tile's western edge.
    """
    # Fixed-point coordinates give each tile its own range on one axis and make the sums
    # independent of row order.
    scale = 2**36
    for batch in batches:
        colatitude, lon_offset = (
            field.to_numpy() for field in batch["centres"].flatten().flatten()
        )
        tiles = np.repeat(
            np.arange(batch.num_rows), batch["centres"].value_lengths().to_numpy()
        )
        sin_colatitude = np.sin(colatitude)
        areas = np.zeros(batch.num_rows)
        for strip in range(strips):
            midline = (batch["top"].to_numpy() + strip + 0.5) * height
            width = np.where(midline < np.pi, np.sin(midline), 0)
            # The haversine formula, solved for the difference in longitude.
            lon_term = (
                np.sin(radius / 2) ** 2 - np.sin((midline[tiles] - colatitude) / 2) ** 2
            )
            hits = (lon_term > 0).nonzero()[0]
            lon_term, hit_tiles = lon_term[hits], tiles[hits]
            haversine = lon_term / np.maximum(
                width[hit_tiles] * sin_colatitude[hits], lon_term
            )
            delta_lon = np.degrees(2 * np.arcsin(np.sqrt(haversine)))
            intervals = np.clip(
                [lon_offset[hits] - delta_lon, lon_offset[hits] + delta_lon], 0, 1
            )
            # Sorting starts and ends separately preserves the union and removes nested intervals.
            starts, ends = np.sort(
                np.rint(intervals * scale).astype(np.int64) + hit_tiles * scale
            )
            starts[1:] = np.maximum(starts[1:], ends[:-1])
            areas += width * np.bincount(hit_tiles, ends - starts, batch.num_rows)
        area = pa.array(np.radians(areas / scale) * height)
        yield batch.drop_columns("centres").append_column("area", area)
