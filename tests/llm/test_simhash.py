import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spokemart.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
    build_spanning_edges,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return signed(
        sum(
            1 << b
            for b in range(64)
            if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
        )
    )


def brute_force_similar_pairs(fingerprints, max_bits):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_bits]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_fingerprints(count):
    """Generate fingerprints from random walks (1-4 bit flips per step), plus one dense cluster."""
    rng, fingerprints = random.Random(0), [0]
    for step in range(count):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            fingerprints[-1] ^ flip_mask if step % 20 else rng.getrandbits(64)
        )
    fingerprints += [2**63 | rng.getrandbits(12) for _ in range(count // 2)]
    return sorted(set(map(signed, fingerprints)))


@pytest.mark.parametrize("max_bits", [0, 2, 5])
def test_close_pairs_match_brute_force(max_bits):
    fingerprints = generate_fingerprints(1000)
    batches = find_close_pairs(np.array(fingerprints), max_bits)
    actual = [
        tuple(sorted(pair.values())) for batch in batches for pair in batch.to_pylist()
    ]
    assert sorted(actual) == brute_force_similar_pairs(fingerprints, max_bits)


def test_splitting_oversized_shards_preserves_connected_components(spark):
    fingerprints = generate_fingerprints(600)
    edges = build_spanning_edges(
        table(spark, "fingerprint long", zip(fingerprints)), 2, shard_rows=25
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, 2)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    words = split_words(generate_text(1, 400))
    rows = [
        (n, " ".join([*words[:n], *["edit"] * (n % 9), *words[n + 1 :]]))
        for n in range(60)
    ]
    rows += [
        (100, "Two words"),
        (101, "two\tWORDS"),
        (102, "É"),
        (103, "é"),
        *make_edge_case_documents(),
    ]
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, brute_force_similar_pairs(distinct_fingerprints, 2)
    )
    assert max(map(len, components.values())) > 5

    def get_component_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, candidate in doc_fingerprints
                if candidate in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    result_df = near_duplicate_groups(table(spark, "documents", rows))
    expected = Counter(
        (doc_id, fingerprint, get_component_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )
    assert (
        collect_multiset(result_df, "doc_id", "fingerprint", "component_id") == expected
    )


def test_dedup_keeps_exactly_one_row_per_group(spark):
    rows = [(n, "a hot group of copies") for n in range(5, 500)]
    rows += [
        (5, "a hot group of copies"),
        (None, "A HOT group of copies"),
        (5, "another text"),
    ]
    rows += [(None, "no id"), (None, "no id"), (2, None), (3, "")]
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(table(spark, "documents", rows))
    )
    expected = [
        (5, "a hot group of copies"),
        (5, "another text"),
        (None, "no id"),
        (2, None),
    ]
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(expected)
    assert_conflicting_columns_preserved(deduped_df)


def test_dedup_shuffles_text_only_once(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = table(spark, "documents", [(n, generate_text(n, 20)) for n in range(6)])
    drop_near_duplicates(docs_df).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:row|text)#", plan)) == 1
    assert "row_number(), 1, Partial" in plan


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, "documents", [])).collect() == []
