import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokemart.llm.mixing import build_mix, plan_mix
from spokemart.llm.queries import cycling_weights
from spokemart.llm.quotas import (
    STEPS_PER_EPOCH,
    compute_capped_targets,
    allocate_tokens,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    make_edge_case_documents,
    table,
    add_conflicting_columns,
    split_words,
)


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 1, "b": 10, "c": 89, None: 5}
    weights = {"a": 2, "b": 1, "c": 1}
    assert compute_capped_targets(sizes, weights, 100, 3) == {
        "a": 3,
        "b": 30,
        "c": 67,
        None: 0,
    }


def test_allocates_shared_tokens_to_source_without_exclusive_tokens():
    sizes = {("a", "b"): 80, ("a",): 80}
    assert allocate_tokens(sizes, {"a": 80, "b": 80}, 3) == {
        ("a", "b"): {"a": 0, "b": 80},
        ("a",): {"a": 80},
    }


@given(
    st.dictionaries(
        st.sampled_from(["a", "b", "ab", "bc", "ac"]).map(tuple),
        st.integers(0, 2),
        max_size=3,
    ),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 4))),
)
@settings(deadline=None, max_examples=60)
def test_allocation_is_min_cost_max_flow(sizes, quotas):
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_allocation(amounts):
        by_pattern, by_source = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            by_pattern[pattern] += amount
            by_source[source] += amount
        if any(by_pattern[x] > 2 * sizes[x] for x in sizes) or any(
            by_source[x] > quotas[x] for x in quotas
        ):
            return -1, 0
        costs = (
            -(-n * STEPS_PER_EPOCH // sizes[x])
            for x in sizes
            for n in range(1, by_pattern[x] + 1)
        )
        return sum(amounts), -sum(costs)

    flow = allocate_tokens(sizes, quotas, 2)
    best_score = max(
        map(
            score_allocation,
            product(*(range(quotas[source] + 1) for _, source in arcs)),
        )
    )
    assert (
        score_allocation([flow[pattern][source] for pattern, source in arcs])
        == best_score
    )


def test_overlapping_sources_meet_targets_within_tolerance(spark):
    rng = random.Random(0)
    patterns = [["web"]] * 12 + [
        ["web", "news"],
        ["news", "web", "web"],
        ["news", "law"],
        ["law"],
        [],
        None,
    ]
    rows = [(n, "w " * rng.randint(1, 40), rng.choice(patterns)) for n in range(3000)]
    docs_df = table(spark, "doc_id long, text string, tags array<string>", rows)
    weights = {"web": 2, "news": 1, "law": 1}
    plan_rows = plan_mix(docs_df, weights, F.col("tags")).collect()
    total_tokens = sum(row.size for row in plan_rows)
    sampled_tokens = Counter()
    for row in plan_rows:
        assert row.copies == sum(use.copies for use in row.uses) <= 3
        assert {use.source for use in row.uses if use.copies >= 0} == set(
            row.tags or []
        )
        sampled_tokens.update({use.source: use.copies * row.size for use in row.uses})
    assert sampled_tokens == pytest.approx(
        {x: total_tokens * weight / 4 for x, weight in weights.items()}, abs=80
    )
    assert max(row.copies for row in plan_rows if row.tags == ["web"]) == 1


def test_mix_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rows = [(n, "w " * (n % 90), "en", "hot" if n % 3 else "Zed") for n in range(2000)]
    rows += make_edge_case_documents()
    plan_rows = plan_mix(table(spark, "documents", rows), cycling_weights).collect()
    assert Counter(tuple(row[:4]) for row in plan_rows) == Counter(rows)

    sizes = Counter()
    sampled_tokens = Counter()
    targets = {}
    for row in plan_rows:
        assert row.size == len(split_words(row.text)) and (row.size or not row.copies)
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.size * row.copies
        targets[row.source] = row.uses[0].target
    assert all(row.uses[0].source_size == sizes[row.source] for row in plan_rows)
    unit_target = (sizes.total() - 3 * 40) / 6
    assert targets == pytest.approx(
        {
            "Zed": unit_target,
            "hot": 2 * unit_target,
            "web": 3 * unit_target,
            None: 3 * 40,
        }
    )
    assert all(
        abs(sampled_tokens[source] - targets[source]) < 2
        for source in ("Zed", "hot", None)
    )

    mixed_df = build_mix(
        add_conflicting_columns(table(spark, "documents", rows[::-1], 5)),
        cycling_weights,
    )
    expected = Counter(
        (row.doc_id, row.text) for row in plan_rows for _ in range(row.copies)
    )
    assert collect_multiset(mixed_df, "doc_id", "text") == expected
    assert_conflicting_columns_preserved(mixed_df)


def test_different_seeds_sample_different_documents(spark):
    docs_df = table(spark, "documents", [(n, "w", "en", "web") for n in range(100)])
    sample_a, sample_b = (
        collect_multiset(build_mix(docs_df, {"web": 1}, share=0.5, seed=seed), "doc_id")
        for seed in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == 50 and sample_a != sample_b


def test_empty_input_returns_no_rows(spark):
    assert build_mix(table(spark, "documents", []), cycling_weights).collect() == []
