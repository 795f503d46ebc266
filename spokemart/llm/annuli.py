"""Distance bounds and top-k search for a pivot-based index, per shard or query batch.

An *annulus* is a block of vectors that have the same nearest pivot and lie within a contiguous
range of distances from it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spokemart.llm.corpus import LONG_MAX, LONG_MIN, concat_ranges, run_starts

ANNULUS_ROWS = 256

# Tolerance relative to the squared terms of a distance. Rounding errors stay far below it.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Annuli:
    """Per-annulus statistics: pivot index, inner and outer radius, and maximum vector norm."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    def gaps(self, pivot_dists: np.ndarray) -> np.ndarray:
        """Return the triangle-inequality lower bound on each query's distance to each annulus."""
        centre_dists = pivot_dists[:, self.pivot]
        return np.maximum(
            0, np.maximum(self.inner - centre_dists, centre_dists - self.outer)
        )

    def ceilings(self, queries: np.ndarray, pivot_dists: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in each annulus.

        Uses the identity 2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2.
        """
        query_norms = norms(queries)[:, None]
        squared_norms = query_norms**2 + self.norm**2
        bounds = np.minimum(
            (squared_norms - self.gaps(pivot_dists) ** 2) / 2, query_norms * self.norm
        )
        return np.maximum(
            bounds + _TOLERANCE * (squared_norms + pivot_dists[:, self.pivot] ** 2),
            LONG_MIN,
        )


class Shard:
    """One range partition of the index, built from rows sorted by `pivot` and `distance`."""

    def __init__(self, rows: pa.Table, pivots: np.ndarray) -> None:
        self.pivots = pivots
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = as_matrix(rows["embedding"].combine_chunks(), pivots.shape[1])
        pivot = rows["pivot"].to_numpy()
        distance = rows["distance"].to_numpy()
        rank = np.arange(len(pivot)) - pivot.searchsorted(pivot)
        self.starts = run_starts(pivot, rank // ANNULUS_ROWS)
        self.stops = np.append(self.starts[1:], len(pivot))
        max_norms = np.maximum.reduceat(norms(self.vectors), self.starts)
        self.annuli = Annuli(
            pivot[self.starts],
            distance[self.starts],
            distance[self.stops - 1],
            max_norms,
        )
        self.scored = 0

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, vector ids and scores of each query's top `k` in this shard.

        Self-matches and scores below the query's minimum score are excluded. Each query visits the
        annuli by descending upper bound, in exponentially growing batches, and stops once the
        bounds fall below its k-th score.
        """
        pivot_dists = pivot_distances(queries, self.pivots)
        upper_bounds = self.annuli.ceilings(queries, pivot_dists)
        ranks = np.lexsort((pivot_dists[:, self.annuli.pivot], -upper_bounds)).argsort(
            axis=1
        )
        top_k = _TopKAccumulator(min_scores, k)
        start, stop = 0, 1
        while (
            to_visit := (ranks >= start)
            & (ranks < stop)
            & (upper_bounds >= top_k.floors[:, None])
        ).any():
            for annulus in to_visit.any(axis=0).nonzero()[0]:
                query_rows = (
                    to_visit[:, annulus] & (upper_bounds[:, annulus] >= top_k.floors)
                ).nonzero()[0]
                vector_rows = slice(self.starts[annulus], self.stops[annulus])
                scores = _inner_products(queries[query_rows], self.vectors[vector_rows])
                not_self = query_ids[query_rows, None] != self.ids[vector_rows]
                top_k.offer(query_rows, self.ids[vector_rows], scores, not_self)
                self.scored += scores.size
            start, stop = stop, 8 * stop
        return (
            top_k.filled.nonzero()[0],
            top_k.ids[top_k.filled],
            top_k.scores[top_k.filled],
        )


class _TopKAccumulator:
    """The running top `k` of each query in a batch, and the minimum score for new candidates."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.floors = min_scores.copy()
        self.filled = np.zeros((len(min_scores), k), bool)
        self.ids, self.scores = np.zeros((2, len(min_scores), k), np.int64)

    def offer(
        self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, valid: np.ndarray
    ) -> None:
        valid = valid & (scores >= self.floors[rows, None])
        has_candidates = valid.any(axis=1)
        rows = rows[has_candidates]
        filled = np.hstack([self.filled[rows], valid[has_candidates]])
        ids = np.hstack([self.ids[rows], np.tile(ids, (len(rows), 1))])
        scores = np.hstack([self.scores[rows], scores[has_candidates]])
        order = np.lexsort((ids, ~scores, ~filled))[:, : self.ids.shape[1]]
        for current, merged in (
            (self.filled, filled),
            (self.ids, ids),
            (self.scores, scores),
        ):
            current[rows] = np.take_along_axis(merged, order, axis=1)
        full_rows = rows[self.filled[rows, -1]]
        self.floors[full_rows] = self.scores[full_rows, -1]


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert an Arrow array of integer lists to a zero-padded matrix with one row per list."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    flat_indices = concat_ranges(np.arange(len(vectors)) * dimensions, lengths)
    matrix.flat[flat_indices] = vectors.flatten().to_numpy()
    return matrix


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    squared_dists = (
        norms(vectors)[:, None] ** 2 + norms(pivots) ** 2 - 2 * (vectors @ pivots.T)
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clipped to the int64 range.

    Uses doubles when no sum can exceed 2^53, and arbitrary-precision integers otherwise.
    """
    left = queries.astype(float)
    right = vectors.astype(float)
    if norms(left).max(initial=0) * norms(right).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return exact.clip(LONG_MIN, LONG_MAX).astype(np.int64)
