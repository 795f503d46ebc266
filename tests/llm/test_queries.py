"""Compare the full-table queries with reference implementations on the smallest sample dataset."""

import hashlib
import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spokemart.llm import queries
from tests.llm.support import split_words
from tests.llm.test_packing import read_vocabulary
from tests.llm.test_pii import BASE_PATTERNS, reference_base_spans
from tests.llm.test_quality import reference_counts
from tests.llm.test_simhash import (
    brute_force_similar_pairs,
    find_connected_components,
    reference_fingerprint,
)
from tests.llm.test_suffix_dedup import brute_force_substring_dedup as plain_repeats
from tests.llm.test_top_k import brute_force_top_k as plain_top_k


@pytest.fixture(scope="module")
def results(spark, tiny_dir, request):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(test_name):
        return getattr(queries, test_name.removeprefix("test_"))(
            spark, tiny_dir
        ).collect()

    test_names = [
        test.name for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in test_names}


@pytest.fixture
def rows(results, request):
    """Return the collected rows of the query that the current test is named after."""
    return results[request.node.name].result()


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


@pytest.fixture(scope="module")
def docs(tiny_dir):
    return read(tiny_dir, "documents", "doc_id", "text")


def test_suffix_dedup(rows, docs):
    expected = []
    for doc_id, spans, retained_bytes in plain_repeats(docs, 50):
        removed_count = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(retained_bytes) + removed_count,
                removed_count,
                len(spans),
                digest,
            )
        )
    assert sorted(rows) == sorted(expected)


def test_warc_round_trip(rows, tiny_dir):
    pages = [
        (page_id, html.encode())
        for page_id, html in read(tiny_dir, "pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(html), hashlib.sha1(html).hexdigest()) for page_id, html in pages
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)


def test_line_dedup(rows, docs):
    output_lines = [line for row in rows for line in row.text.split("\n") if line]
    input_lines = [line for _, text in docs for line in text.split("\n") if line]
    assert (
        len(output_lines)
        == len(set(output_lines) & set(input_lines))
        > 0.9 * len(set(input_lines))
    )
    assert len(input_lines) - len(output_lines) == sum(
        row.n_lines_removed for row in rows
    )


def test_exact_top_k(rows, tiny_dir):
    embeddings = read(tiny_dir, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    query_vectors = [row for row in vectors if row[0] % 50 == 0]
    assert sorted(rows) == sorted(plain_top_k(vectors, query_vectors, 5))


def test_source_mix(rows, docs):
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in docs
    }
    target_sizes = {row.source: row.target for row in rows}
    sampled_sizes = Counter()
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert sum(target_sizes.values()) == pytest.approx(sum(row.size for row in rows))
    assert sampled_sizes == pytest.approx(target_sizes, rel=0.1)


def test_best_fit_packing(rows, docs):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in docs
    }
    for row in rows:
        piece = token_ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(piece, "<u4"))
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert len({row.sequence_id for row in rows}) <= math.ceil(total_tokens / 2048) + 1


def test_url_verdicts(rows, tiny_dir):
    expected = [
        (page_id, *urlsplit(url)[1:3])
        for page_id, url in read(tiny_dir, "pages", "page_id", "url")
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    rule_verdicts = {(row.rule, row.verdict) for row in rows if row.rule}
    assert rule_verdicts and rule_verdicts <= {
        (rule.name, rule.action) for rule in queries.SITE_RULES
    }


def test_adaptive_quality(rows, docs, tiny_dir):
    assert sorted(row[:7] for row in rows) == sorted(
        reference_counts(*doc) for doc in docs
    )
    predictions = {row.doc_id: row.kept for row in rows if not row.base_failed}
    labels = read(tiny_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                predictions[doc_id] == quality
                for doc_id, quality in labels
                if doc_id in predictions
            ]
        )
        > 0.97
    )


def test_simhash_groups(rows, docs):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    components = find_connected_components(
        fingerprints.values(), brute_force_similar_pairs(fingerprints.values(), 2)
    )
    expected = [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted(rows) == sorted(expected)


def test_personal_data(rows, docs):
    for row, (doc_id, text) in zip(sorted(rows), sorted(docs), strict=True):
        base_spans = [":".join(map(str, span)) for span in reference_base_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_PATTERNS
        ]
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
        )
        assert set(base_spans) <= set(row.spans.split(","))
        assert row.spans.count("card") == row.n_card
        assert not row.spans or any(map(str.isdigit, text)) or "AKIA" in text
