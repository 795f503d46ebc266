import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokemart.llm import suffix_dedup
from spokemart.llm.induced_sort import permuted_lcp, build_suffix_array
from spokemart.llm.suffix_dedup import SHARD_BYTES, remove_duplicate_spans
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
)


def assert_suffix_and_lcp_arrays(text: bytes) -> None:
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    actual_lcp = permuted_lcp(np.frombuffer(text, np.uint8), suffix_array)[suffix_array]
    assert actual_lcp.tolist() == [0, *expected_lcp][: len(text)]


@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from(b"\0a\xff"), max_size=300).map(bytes)
)
@settings(deadline=None, max_examples=300)
def test_induced_sort_matches_naive_sort(text):
    assert_suffix_and_lcp_arrays(text)


def test_induced_sort_handles_long_periodic_and_self_similar_texts():
    previous_word, fibonacci_word = b"a", b"ab"
    while len(fibonacci_word) < 1500:
        previous_word, fibonacci_word = fibonacci_word, fibonacci_word + previous_word
    for text in (
        fibonacci_word,
        b"z" * 1500,
        b"abc" * 500,
        generate_text(1, 3000).encode(),
    ):
        assert_suffix_and_lcp_arrays(text)


def brute_force_substring_dedup(rows, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            first_doc_ids.setdefault(text[start : start + window_size], doc_id)
    for doc_id, text in texts:
        duplicate_mask = [False] * len(text)
        for start in range(len(text) - window_size + 1 if doc_id is not None else 0):
            if first_doc_ids[text[start : start + window_size]] < doc_id:
                duplicate_mask[start : start + window_size] = [True] * window_size
        duplicate_runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, tuple(
            (run[0], run[-1] + 1) for run in duplicate_runs
        ), retained_bytes


def collect_dedup_results(result_df) -> Counter:
    rows = result_df.select("doc_id", "spans", "kept").collect()
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, spans, retained_bytes in rows
    )


def make_corpus_with_duplicates():
    rng = random.Random(0)
    passage = generate_text(1, 60)
    page = generate_text(2, 150)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {passage[rng.randrange(99) :]} {generate_text(-n - 999, 9)}",
        )
        for n in range(10, 90)
    ]
    for n in range(100, 250):
        offset = rng.randrange(len(page))
        rows.append(
            (n, f"{page[:offset]}{n % 40}{page[offset + n % 3 :]}" if n % 4 else page)
        )
    rows += [
        (300, "ab" * 3000),
        (301, "ba" * 40),
        (302, "é" * 30),
        (303, "x" + "é" * 30),
    ]
    rows += [
        (None, page),
        (9009, page),
        (9500, generate_text(9007, 60_000)[5000:25_000]),
    ]
    return rows + make_edge_case_documents()


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, SHARD_BYTES), (50, 8_000), (21, 500)]
)
def test_dedup_matches_brute_force_across_shard_sizes(spark, window, shard_bytes):
    rows = make_corpus_with_duplicates()
    if shard_bytes < 1000:
        rows = [(n, f"{n} the same few words here {n % 7}") for n in range(200)]
    result_df = remove_duplicate_spans(
        table(spark, "documents", rows), window, shard_bytes
    )
    assert collect_dedup_results(result_df) == Counter(
        brute_force_substring_dedup(rows, window)
    )


@pytest.fixture
def searched(monkeypatch):
    """Capture the DataFrame of pieces passed to each `_search` call."""
    original_search = suffix_dedup._search
    captured_dfs = []
    monkeypatch.setattr(
        suffix_dedup,
        "_search",
        lambda pieces_df, size: captured_dfs.append(pieces_df)
        or original_search(pieces_df, size),
    )
    return captured_dfs


def test_final_search_merges_consecutive_windows_of_near_duplicates(spark, searched):
    rng = random.Random(1)
    page = generate_text(2, 150)
    edit_offsets = [rng.randrange(len(page)) for _ in range(600)]
    rows = [
        (n, f"{page[:offset]}{n % 40}{page[offset:]}")
        for n, offset in enumerate(edit_offsets)
    ]
    result_df = remove_duplicate_spans(table(spark, "documents", rows), 50, 100_000)
    assert collect_dedup_results(result_df) == Counter(
        brute_force_substring_dedup(rows, 50)
    )
    window_counts = [len(row.piece) - 49 for row in searched[-1].collect()]
    assert 0 < len(window_counts) < sum(window_counts) / 3


def test_windows_with_common_substring_do_not_cause_shard_skew(spark, searched):
    rng = random.Random(2)
    affixes = [rng.randbytes(8).hex() for _ in range(300)] * 2
    common_text = "forty bytes that every document has here"
    rows = [
        (n, f"{affix[:8]}{common_text}{affix[8:]}") for n, affix in enumerate(affixes)
    ]
    result_df = remove_duplicate_spans(table(spark, "documents", rows), 50, 2_000)
    assert collect_dedup_results(result_df) == Counter(
        brute_force_substring_dedup(rows, 50)
    )
    shard_sizes = Counter()
    for row in searched[-1].collect():
        shard_sizes[row.shard] += len(row.piece)
    assert max(shard_sizes.values()) < 2 * 2_000


def test_removal_requires_fifty_byte_match_in_single_earlier_document(spark):
    text = "".join(map(chr, range(40, 120)))
    rows = [
        (1, text[:50] + " " + text[:50]),
        (2, text[50:]),
        (3, text[1:50]),
        (4, text[20:]),
        (5, f"<{text[:50]}>"),
        (6, text),
    ]
    result_df = remove_duplicate_spans(
        add_conflicting_columns(table(spark, "documents", rows))
    )
    assert dict(result_df.select("doc_id", "kept_text").collect()) == dict(rows) | {
        5: "<>",
        6: "",
    }
    assert_conflicting_columns_preserved(result_df)


def test_empty_input(spark):
    assert remove_duplicate_spans(table(spark, "documents", [])).collect() == []
