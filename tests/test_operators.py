"""Test generic operators against brute-force results, using low limits to force slow paths."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spokemart.operators.graphs import label_components, shortest_distances
from spokemart.operators.joins import (
    diff_tables,
    left_join_children,
    lookup_join,
    anti_join,
)
from spokemart.operators.ranking import deduplicate_by_key, number_rows, upsert
from spokemart.operators.series import assign_time_slices, trailing_median
from tests.support import assert_same_rows, create_df, rows_of

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


def test_lookup_join_matches_null_keys(spark):
    df = create_df(spark, KEY_VALUE_SCHEMA, [("a", 1), (None, 2), ("b", 3)])
    lookup_df = create_df(
        spark, {"key": "string", "label": "string"}, [("a", "A"), (None, "none")]
    )
    expected = [("a", 1, "A"), (None, 2, "none"), ("b", 3, None)]
    assert_same_rows(rows_of(lookup_join(df, lookup_df, ["key"], "left")), expected)


@pytest.mark.parametrize("words", [1, 64, 1 << 19])
def test_anti_join_is_exact_at_any_bloom_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr("spokemart.operators.joins._SUMMARY_WORDS", words)
    left_df = create_df(spark, {"key": "bigint"}, zip([None, *range(3_000)] * 2))
    right_df = create_df(spark, {"key": "bigint"}, zip([None, *range(0, 4_000, 3)]))
    expected = [(key,) for key in range(3_000) if key % 3] * 2
    assert sorted(rows_of(anti_join(left_df, right_df, ["key"]))) == sorted(expected)


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_deduplicate_by_key_is_exact_at_any_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("spokemart.operators.joins._SUMMARY_WORDS", words)
    keys = [None, *map(str, range(600))]
    expected = [(key, 1) for key in keys]
    df = create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(key, 2) for key in keys[::3]] + expected + expected[::5],
    )
    assert_same_rows(rows_of(deduplicate_by_key(df, ["key"], ["value"])), expected)


def test_left_join_children_matches_builtin_left_join(spark):
    parents = create_df(
        spark, {"key": "string", "label": "string"}, [("a", "A"), ("b", "B")]
    )
    children = create_df(
        spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 1), ("a", None), ("orphan", 3)]
    )
    columns = ("key", "label", "value")
    expected = rows_of(parents.join(children, "key", "left"), *columns)
    assert rows_of(left_join_children(parents, children, ["key"]), *columns) == expected


def test_diff_tables_is_null_safe(spark):
    old_df = create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [("same", None), ("changed", None), ("gone", 1), (None, 1)],
    )
    new_df = create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [("same", None), ("changed", 0), ("added", None), (None, 1)],
    )
    diff_df = diff_tables(old_df, new_df, ["key"]).selectExpr(
        "key", "old IS NULL", "new IS NULL"
    )
    expected = [
        ("added", True, False),
        ("changed", False, False),
        ("gone", False, True),
    ]
    assert rows_of(diff_df) == expected


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target_df = create_df(spark, KEY_VALUE_SCHEMA, [("kept", 1), ("nulled", 2)])
    updates = [("nulled", 9, 2), ("nulled", None, 1), ("new", 3, 3)]
    updates_df = create_df(spark, {**KEY_VALUE_SCHEMA, "pos": "int"}, updates)
    first_df = upsert(target_df, updates_df, ["key"], ["pos"]).drop("pos")
    second_df = upsert(first_df, updates_df.repartition(3), ["key"], ["pos"]).drop(
        "pos"
    )
    assert (
        rows_of(first_df)
        == rows_of(second_df)
        == [("kept", 1), ("new", 3), ("nulled", None)]
    )


def test_number_rows_handles_hot_key_split_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [(rng.choice(["hot", "hot", None, f"k{n % 9}"]), n) for n in range(900)]
    shuffled_df = create_df(spark, KEY_VALUE_SCHEMA, rng.sample(rows, 900))
    numbered_df = number_rows(shuffled_df, ["key"], [F.desc("value")])

    group_sizes = Counter(key for key, _ in rows)
    positions = Counter()
    expected = []
    for key, value in reversed(rows):
        expected.append((key, value, positions[key], group_sizes[key]))
        positions[key] += 1
    assert_same_rows(
        rows_of(numbered_df, "key", "value", "position", "group_size"), expected
    )
    assert len(set(rows_of(numbered_df, "row_id"))) == 900
    assert len(numbered_df.inputFiles()) == 8


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_trailing_median_of_a_dense_series(spark, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(3)
    start = datetime(2026, 3, 1)
    lookback = timedelta(minutes=90)
    rows = [
        (key, start + timedelta(minutes=minute), rng.randrange(-5, 100))
        for key, size in (("dense", 400), ("sparse", 9), ("single", 1))
        for minute in rng.sample(range(600), size)
    ]
    series_df = create_df(
        spark, {"key": "string", "at": "timestamp", "value": "int"}, rows
    )
    sliced_df = assign_time_slices(
        series_df, "at", back_s=lookback.seconds, length_s=3600
    )
    result_df = trailing_median(sliced_df, ["key"], "at", "value", lookback.seconds)

    expected = []
    for key, event_time, _ in rows:
        history = [
            v
            for k, t, v in rows
            if k == key and event_time - lookback <= t < event_time
        ]
        median = float(statistics.median(history)) if history else None
        expected.append((key, event_time, len(history), median))
    assert_same_rows(rows_of(result_df, "key", "at", "history", "median"), expected)


@pytest.mark.parametrize("chunk_edges", [40, 100_000])
def test_label_components_handles_long_chain_star_and_isolated_nodes(
    spark, chunk_edges
):
    chain_edges = [(n, n + 1) for n in range(599)]
    star_edges = [(1000, n) for n in range(1001, 1300)]
    edges = [*chain_edges, *star_edges, (2000, 2000), (-1, -2), (-2, -1), (-1, -2)]
    random.Random(4).shuffle(edges)
    expected = [range(600), range(1000, 1300), [2000], [3000], [-2, -1]]
    nodes_df = create_df(
        spark, {"id": "bigint"}, [(n,) for group in expected for n in group]
    )

    edges_df = create_df(spark, {"src": "bigint", "dst": "bigint"}, edges)
    actual = defaultdict(list)
    for node, component in rows_of(
        label_components(nodes_df, edges_df, chunk_edges), "id", "component"
    ):
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(list, expected))


@pytest.mark.parametrize("chunk_edges", [1, 100])
def test_shortest_distances_handles_paths_across_blocks(spark, chunk_edges):
    rng = random.Random(5)
    node_pairs = [
        (n, max(0, n + rng.randrange(-4, 9))) for n in range(60) for _ in range(3)
    ]
    edges = [
        (src // 10 % 3, src, dst, rng.choice([0, 1, 1, 5])) for src, dst in node_pairs
    ]
    edges.append((0, 500, 501, 1))
    expected = {0: 0, 900: 0}
    for _ in edges:
        for _, src, dst, cost in edges:
            if src in expected:
                expected[dst] = min(expected.get(dst, 10**9), expected[src] + cost)

    result_df = shortest_distances(
        create_df(
            spark, dict.fromkeys(["block", "src", "dst", "cost"], "bigint"), edges
        ),
        create_df(spark, {"node": "bigint", "block": "bigint"}, [(0, 0), (900, 7)]),
        chunk_edges,
    )
    assert len(expected) > 40
    assert dict(rows_of(result_df, "node", "distance")) == expected
