import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokemart.llm import sketches
from spokemart.llm.quality import COUNT_COLUMNS, assess_quality, filter_by_quality
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)


def reference_counts(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_counts_and_rules(spark):
    rng, five_gram = random.Random(0), "a b c d e"
    texts = [
        *(
            "".join(rng.choices(["a ", "é# ", "\n", "\r", " "], k=60))
            for _ in range(50)
        ),
        *(
            f"{five_gram} {generate_text(1, word_count)} {five_gram}"
            for word_count in (39, 40)
        ),
        *(generate_text(2, word_count) for word_count in (9, 10)),
        "x " * 6,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    assessed_df = assess_quality(table(spark, "documents", rows))
    expected = Counter(reference_counts(*row) for row in rows)
    assert (
        collect_multiset(assessed_df, "doc_id", *COUNT_COLUMNS[:5], "base_failed")
        == expected
    )
    assert assessed_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_thresholds_adapt_to_language_and_source(spark):
    def generate_code(seed):
        return generate_text(seed, 150).replace(" ", "; $")

    def generate_compound_words(seed):
        return generate_text(seed, 150).replace(" ", "schaften ")

    inliers = [
        *((n, generate_text(n, 150), "en", "news") for n in range(300)),
        *((n, generate_code(n), "en", "code") for n in range(300, 350)),
        *((n, generate_compound_words(n), "de", "news") for n in range(350, 400)),
        (400, generate_compound_words(400), "de", "small source"),
        (None, generate_text(401, 150), None, None),
        (402, generate_text(402, 60_000), "en", "news"),
    ]
    outliers = [
        (300, generate_code(300), "en", "news"),
        (500, generate_text(500, 150), "en", "code"),
        (501, generate_compound_words(501), "en", "news"),
        (502, generate_text(502, 150).upper(), "en", "news"),
        (
            503,
            " ".join(f"{word} {word}" for word in split_words(generate_text(503, 75))),
            "en",
            "news",
        ),
        (504, generate_text(504, 150), "de", "small source"),
        (505, generate_code(505), "rare language", "news"),
        (506, None, "en", "news"),
    ]
    rows = [*inliers, inliers[0], *outliers]
    filtered_df = filter_by_quality(
        add_conflicting_columns(table(spark, "documents", rows))
    )
    assert collect_multiset(filtered_df, "doc_id", "text", "lang", "source") == Counter(
        [*inliers, inliers[0]]
    )
    assert_conflicting_columns_preserved(filtered_df)


def test_merged_sketches_match_single_sketch_and_have_one_percent_error_bound(spark):
    rng = random.Random(0)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)]
    values_df = table(
        spark,
        "part long, value double",
        [(n % 7, x) for n, x in enumerate([*values, None])],
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    merged_estimates, single_estimates = (
        sketches.estimate_quantiles(
            sketches.sketch(values_df, group_keys, F.col("value")), [], quantiles
        ).first()
        for group_keys in (["part"], [])
    )
    exact_quantiles = [
        sorted(values)[math.ceil(quantile * 2000) - 1]
        for quantile in quantiles.values()
    ]
    assert merged_estimates == single_estimates
    assert list(merged_estimates) == pytest.approx([2000, *exact_quantiles], rel=0.0101)


def test_empty_or_all_low_quality_input_returns_no_rows(spark):
    for rows in ([], [(1, "too short")]):
        assert filter_by_quality(table(spark, "documents", rows)).collect() == []
