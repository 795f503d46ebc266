"""Document quality filtering with adaptive thresholds per language and source.

A fixed cutoff on word length or symbols suits one kind of text but over-filters another. Instead,
each signal gets a quantile sketch per language and source, and only extreme outliers within a peer
group are rejected. There is no percentile cutoff, so a clean source loses no documents.
"""

from __future__ import annotations

from collections import Counter
from itertools import islice
from operator import eq
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.llm import sketches
from spokemart.llm.corpus import (
    Batches,
    join_by_document_key,
    document_key,
    store,
    unwrap_rows,
    utf8_bytes,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
)

# Each signal is a ratio of two counts: (numerator, denominator, minimum IQR). The minimum matters
# when most documents in a peer group have exactly the same value.
SIGNALS = {
    "word_length": ("word_chars", "n_words", 0.5),
    "symbols": ("n_symbols", "word_chars", 0.01),
    "capitals": ("n_capitals", "word_chars", 0.04),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.2),
    "stutters": ("n_stutters", "n_words", 0.03),
}

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# Ratios are noisy below this word count, so the thresholds widen with their standard error.
_STEADY_WORDS = 100

_SYMBOLS, _CAPITALS = b"#*$%&|<>", ascii_uppercase.encode()
_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def assess_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_peers: int = 40
) -> DataFrame:
    """Return each document's `key`, `doc_id`, `COUNT_COLUMNS`, `base_failed`, `outliers`, `kept`.

    A document fails the base rules if it has fewer than 10 words, or over 20% of its words are in
    repeated 5-grams. Otherwise it is kept unless `outliers` lists a signal more than
    `iqr_multiplier` interquartile ranges outside its peer group's quartiles. Peers are documents
    with the same language and source that pass the base rules. With fewer than `min_peers` of them,
    the group falls back to the language, and then to the whole corpus.

    Null text is treated as empty and fails. A null language or source forms its own group.
    Duplicate rows are each counted and returned; ids may be null. Texts are measured in full, extra
    columns are ignored, and empty input returns an empty result.
    """
    counts = store(compute_quality_counts(docs))
    thresholds = store(
        compute_thresholds(store(sketch_signals(counts)), iqr_multiplier, min_peers)
    )
    return apply_thresholds(counts, thresholds)


def filter_by_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_peers: int = 40
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns unchanged."""
    rejected = assess_quality(docs, iqr_multiplier, min_peers).filter(~F.col("kept"))
    rejected_groups = rejected.groupBy("key").agg(
        F.collect_set("peers").alias("rejected_in")
    )
    peer_group = _peer_group_key(F.col("row.lang"), F.col("row.source"))
    is_rejected = F.coalesce(F.array_contains("rejected_in", peer_group), F.lit(False))
    return unwrap_rows(join_by_document_key(docs, rejected_groups).filter(~is_rejected))


def compute_quality_counts(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, `doc_id`, `peers` group, `COUNT_COLUMNS` and `base_failed`."""
    peer_group = _peer_group_key(F.col("lang"), F.col("source")).alias("peers")
    texts = docs.select(
        document_key(), "doc_id", peer_group, utf8_bytes("text").alias("text")
    )
    schema = ", ".join(
        [texts.drop("text").schema.toDDL(), *(f"{name} long" for name in COUNT_COLUMNS)]
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return texts.mapInArrow(_measure_batches, schema).withColumn(
        "base_failed", base_failed
    )


def sketch_signals(counts: DataFrame) -> DataFrame:
    """Build a quantile sketch per `peers` and `signal`. Sketches can be unioned across crawls."""
    values = counts.filter(~F.col("base_failed")).select(
        "peers", F.explode(_signal_map()).alias("signal", "value")
    )
    return sketches.sketch(values, ["peers", "signal"], F.col("value"))


def compute_thresholds(
    signal_sketches: DataFrame, iqr_multiplier: float = 3.0, min_peers: int = 40
) -> DataFrame:
    """Compute `limits` per `peers` group: each signal's quartiles and the margin beyond them."""
    signal_sketches = signal_sketches.withColumn("language", F.struct("peers.lang"))

    def estimate_quartiles(name: str, *keys: str) -> DataFrame:
        estimates = sketches.estimate_quantiles(
            signal_sketches, [*keys, "signal"], {"low": 0.25, "high": 0.75}
        )
        return estimates.select(
            *keys, "signal", F.struct("count", "low", "high").alias(name)
        )

    quartiles = (
        estimate_quartiles("own", "peers", "language")
        .join(estimate_quartiles("wider", "language"), ["language", "signal"])
        .join(estimate_quartiles("widest"), "signal")
    )
    eligible_levels = [
        F.when(F.col(name)["count"] >= min_peers, F.col(name))
        for name in ("own", "wider")
    ]
    low, high = (
        F.coalesce(*eligible_levels, "widest")[bound].alias(bound)
        for bound in ("low", "high")
    )
    min_iqr = F.create_map(
        *(F.lit(x) for name, spec in SIGNALS.items() for x in (name, spec[2]))
    )
    margin = iqr_multiplier * F.greatest(high - low, min_iqr[F.col("signal")])
    limit = F.struct("signal", low, high, margin.alias("margin"))
    return quartiles.groupBy("peers").agg(
        F.sort_array(F.collect_list(limit)).alias("limits")
    )


def apply_thresholds(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `outliers` and `kept` to the counts. Groups without thresholds have no outliers."""
    noise_factor = F.sqrt(
        F.greatest(F.lit(1), F.try_divide(F.lit(_STEADY_WORDS), "n_words"))
    )

    def is_outlier(limit: Column) -> Column:
        margin = limit["margin"] * noise_factor
        return ~_signal_map()[limit["signal"]].between(
            limit["low"] - margin, limit["high"] + margin
        )

    outliers = F.coalesce(F.filter("limits", is_outlier)["signal"], F.array())
    assessed = (
        counts.join(thresholds, "peers", "left")
        .withColumn("outliers", outliers)
        .drop("limits")
    )
    return assessed.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def _peer_group_key(lang: Column, source: Column) -> Column:
    """Build a null-safe join key: structs match even when their fields are null."""
    return F.struct(
        lang.cast("string").alias("lang"), source.cast("string").alias("source")
    )


def _signal_map() -> Column:
    ratios = {
        name: F.try_divide(numerator, denominator)
        for name, (numerator, denominator, _) in SIGNALS.items()
    }
    return F.create_map(
        *(x for name, ratio in ratios.items() for x in (F.lit(name), ratio))
    )


def _measure_batches(batches: Batches) -> Batches:
    for batch in batches:
        counts = np.array(
            [_compute_text_counts(text.as_py()) for text in batch["text"]], np.int64
        )
        batch = batch.drop_columns("text")
        for name, column in zip(
            COUNT_COLUMNS, counts.reshape(-1, len(COUNT_COLUMNS)).T
        ):
            batch = batch.append_column(name, pa.array(column))
        yield batch


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the counts for one text, in `COUNT_COLUMNS` order."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATIONS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, _CAPITALS)),
        sum(map(eq, words, islice(words, 1, None))),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words covered by repeated n-grams. Hashes only pick candidates for exact comparison."""
    ngrams = zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS)))
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not duplicate_hashes.size:
        return 0
    candidate_starts = np.isin(hashes, duplicate_hashes).nonzero()[0].tolist()
    ngram_counts = Counter(
        tuple(words[start : start + WINDOW_WORDS]) for start in candidate_starts
    )
    covered_words = prev_end = 0
    for start in candidate_starts:
        if ngram_counts[tuple(words[start : start + WINDOW_WORDS])] > 1:
            covered_words += start + WINDOW_WORDS - max(start, prev_end)
            prev_end = start + WINDOW_WORDS
    return covered_words
