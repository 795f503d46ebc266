import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokemart.llm.annuli import Shard, pivot_distances
from spokemart.llm.corpus import LONG_MIN
from spokemart.llm.top_k import SHARD_NUMBERS, quantize, top_inner_products
from tests.llm.support import collect_multiset, table, add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(rows, queries, k):
    def filter_valid(records):
        return [
            (vec_id, vector)
            for vec_id, vector in records
            if vec_id is not None and vector is not None and None not in vector
        ]

    for query_id, query in filter_valid(queries):
        candidates = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in filter_valid(rows)
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(candidates[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def generate_clustered_vectors(rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 8))
    centroids *= 300 / np.linalg.norm(centroids, axis=1)[:, None]
    return (centroids[np.arange(rows) % 12] + rng.normal(0, 5, (rows, 8))).astype(
        int
    ), centroids


@pytest.mark.parametrize("shard_numbers", [SHARD_NUMBERS, 700])
def test_top_k_matches_brute_force(spark, shard_numbers):
    rng = np.random.default_rng(1)
    random_vectors = rng.integers(-3, 4, (300, 8)) * rng.integers(0, 40, (300, 1))
    duplicate_vectors = [[7, 7, 7, 7, 300, 7, 7, 7]] * 500
    rows = list(
        enumerate(
            [
                *generate_clustered_vectors(700)[0].tolist(),
                *random_vectors.tolist(),
                *duplicate_vectors,
            ]
        )
    )
    queries = rows[::17]
    input_dfs = (table(spark, VECTOR_SCHEMA, records) for records in (rows, queries))
    result_df = top_inner_products(*input_dfs, 5, shard_numbers)
    assert collect_multiset(result_df) == Counter(brute_force_top_k(rows, queries, 5))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 2, 3]),
        (1, [1, 2, 3]),
        (2, [-5, 0]),
        (3, []),
        (4, None),
        (5, [1, None, 3]),
        (None, [9, 9, 9]),
        (6, [2**30 + 1, 1, 0]),
        (7, [2**30 + 1, 2, 0]),
    ]
    vectors_df = add_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    assert collect_multiset(top_inner_products(vectors_df, vectors_df, 9)) == Counter(
        brute_force_top_k(rows, rows, 9)
    )


def test_bounds_prune_search_on_clustered_vectors():
    vectors, pivots = generate_clustered_vectors(6000)
    distances = pivot_distances(vectors, pivots)
    sort_keys = {"pivot": distances.argmin(axis=1), "distance": distances.min(axis=1)}
    arrow_table = pa.table(
        {"vec_id": np.arange(6000), "embedding": vectors.tolist(), **sort_keys}
    )
    shard = Shard(
        arrow_table.sort_by([(name, "ascending") for name in sort_keys]), pivots
    )
    _, _, scores = shard.search(vectors[:50], np.full(50, -1), np.full(50, LONG_MIN), 3)
    assert (
        scores.tolist() == (-np.sort(-vectors[:50] @ vectors.T)[:, :3]).ravel().tolist()
    )
    assert shard.scored < 50 * 6000 / 8


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    row = (1, [0.5, -0.001, 0.00390625, math.nan, math.inf, -math.inf, None])
    result_df = table(spark, "embeddings", [row]).select(quantize("embedding"))
    assert result_df.first()[0] == [128, -1, 1, None, None, None, None]


def test_empty_input(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [1]), (2, [2])])
    empty_df = vectors_df.filter(F.lit(False))
    assert (
        top_inner_products(empty_df, vectors_df).collect()
        == top_inner_products(vectors_df, empty_df).collect()
        == []
    )
