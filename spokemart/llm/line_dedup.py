"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

An edit inserts, deletes or replaces one word, which is how boilerplate varies: a date, a name, a
counter. A line's *variants* are copies of it with one gap per allowed edit, where a gap either
replaces a deleted word or is inserted (an empty gap). Two lines are within the edit distance if
and only if they share a variant, so each line is compared only with the earliest line of each
variant, avoiding an all-pairs comparison.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.functions.columns import prevent_inlining, zero_if_null
from spokemart.llm.corpus import (
    WORD_PATTERN,
    join_by_document_key,
    document_key,
    store,
    unwrap_rows,
)
from spokemart.operators.joins import lookup_join

# The `place` column is the document key followed by the line number, so it sorts in corpus order.
_KEY_BYTES, _NUMBER_BYTES = 16, 4


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_words: int = 8) -> DataFrame:
    """Remove lines that duplicate an earlier line, and add an `n_lines_removed` column.

    Lines are split on line feeds and ordered by `doc_id`, then by position. A line is removed if an
    earlier input line has the same words, or if both have at least `min_words` words and are at
    most `max_edits` word edits apart. Blank lines are kept. A line of n words has about
    (2n)^max_edits variants, so the cost for one edit is linear even on very long lines.

    Null text stays null, and text with every line removed becomes empty. Null ids sort last, and a
    hash of the text breaks ties between equal ids. Rows with the same id and text count as one
    document and get the same result. `text` and `n_lines_removed` overwrite input columns of the
    same name; all others pass through. Empty input returns an empty result.
    """
    deduped = _strip_duplicate_lines(docs, max_edits, min_words)
    n_removed = zero_if_null(F.array_size("removed")).cast("long")
    return unwrap_rows(deduped, text=F.col("rest"), n_lines_removed=n_removed)


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Deduplicate like `dedup_lines`, but add no column and drop documents that lose all words."""
    deduped = _strip_duplicate_lines(docs, max_edits, min_words)
    has_content = F.col("removed").isNull() | F.col("rest").rlike(WORD_PATTERN)
    return unwrap_rows(deduped.filter(has_content), text=F.col("rest"))


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Return each duplicate's `key` and `line` with a matching `earlier_key` and `earlier_line`."""
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words.")
    lines = store(_hash_lines(docs, max_edits, min_words))
    distinct_lines = store(
        lines.groupBy("hash", "check").agg(
            F.min("place").alias("earlier"),
            F.count("*").alias("times"),
            F.first("segments").alias("segments"),
        )
    )
    exact_matches = lookup_join(
        lines, distinct_lines.filter(F.col("times") > 1), ["hash", "check"]
    )
    exact_matches = exact_matches.filter(F.col("place") > F.col("earlier")).select(
        "place", "earlier"
    )

    candidates = store(_find_candidate_lines(docs, distinct_lines))
    near_matches = _verify_edit_distance(
        store(_find_candidate_pairs(candidates, max_edits)), candidates, max_edits
    )
    matches = exact_matches.union(near_matches).select(
        *_decode_line_position("place"), *_decode_line_position("earlier")
    )
    return matches.toDF("key", "line", "earlier_key", "earlier_line")


def _strip_duplicate_lines(
    docs: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return wrapped documents with their `removed` line numbers and remaining text (`rest`)."""
    duplicates = find_duplicate_lines(docs, max_edits, min_words)
    joined = join_by_document_key(
        docs,
        store(duplicates.groupBy("key").agg(F.collect_set("line").alias("removed"))),
    )
    lines = F.when(F.col("removed").isNotNull(), F.split("row.text", "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    joined = joined.withColumn("lines", prevent_inlining(lines))
    return joined.select(
        "row",
        "removed",
        prevent_inlining(F.coalesce(deduped_text, "row.text")).alias("rest"),
    )


def _hash_lines(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return each non-blank line's `place`, a 128-bit hash of its words, and its `segments`."""
    lines = docs.select(document_key(), "text").select(
        "key", F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    lines = lines.select(
        _encode_line_position(),
        prevent_inlining(_words(F.col("content"))).alias("words"),
    )
    normalized = F.array_join("words", " ")
    return lines.filter(F.size("words") > 0).select(
        "place",
        F.xxhash64(normalized).alias("hash"),
        F.xxhash64(F.size("words"), normalized).alias("check"),
        F.when(F.size("words") >= min_words, _segment_hashes(max_edits)).alias(
            "segments"
        ),
    )


def _segment_hashes(max_edits: int) -> Column:
    """Build a few blocking keys per line, such that lines sharing a variant share at least one.

    Of `max_edits + 1` disjoint segments of a variant, at least one has no gap. The first segment is
    anchored to the line's start and the last to its end; the others are shifted by the number of
    empty gaps before them.
    """
    n, hashes = F.size("words"), []
    for empty_gaps in range(max_edits + 1):
        width = F.floor((n + empty_gaps) / (max_edits + 1)).cast("int")
        # Round the width down so that variants of similar length usually produce the same hashes.
        width = F.when(width < 8, width).otherwise(width - width % 4)
        starts = [(0, F.lit(0)), (max_edits, n - width)] + [
            (index, F.greatest(F.lit(0), index * width - shift))
            for index in range(1, max_edits)
            for shift in range(empty_gaps + 1)
        ]
        for index, start in starts:
            segment = F.array_join(F.slice("words", start + 1, width), " ")
            hashes.append(F.xxhash64(F.lit(index), segment))
    return F.array_distinct(F.array(*hashes))


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the `place`, `words` and a compact `id` of lines that share a segment with another.

    The variants of all other lines cannot match, so those lines are pruned before the shuffle.
    """
    segments = distinct_lines.select("earlier", F.explode("segments").alias("segment"))
    candidates = _keep_duplicate_keys(segments, "segment").select(
        *_decode_line_position("earlier")
    )
    candidates = candidates.groupBy("key").agg(F.collect_set("line").alias("wanted"))
    lines = join_by_document_key(docs, candidates, "inner").select(
        "key", "wanted", prevent_inlining(F.split("row.text", "\n")).alias("lines")
    )
    selected_lines = F.transform(
        "wanted", lambda line: F.struct(line, F.get("lines", line))
    )
    lines = lines.select("key", F.inline_outer(selected_lines).alias("line", "content"))
    return (
        lines.select(_encode_line_position(), "content")
        .distinct()
        .select(
            "place",
            _words(F.col("content")).alias("words"),
            F.monotonically_increasing_id().alias("id"),
        )
    )


def _find_candidate_pairs(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line's `place` with the `earlier` positions where its variants first occur."""
    shared_variants = _keep_duplicate_keys(
        _generate_variant_keys(candidates, max_edits), "variant"
    )
    shared_variants = store(
        shared_variants.join(candidates.select("id", "place"), "id").drop("id")
    )
    earliest = shared_variants.groupBy("variant").agg(F.min("place").alias("earlier"))
    pairs = lookup_join(shared_variants, earliest, ["variant"]).filter(
        F.col("place") > F.col("earlier")
    )
    return pairs.select("place", "earlier").distinct()


def _generate_variant_keys(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Generate a hash key for every variant of every line, at constant cost per variant.

    A key is the XOR of the hashes of the variant's length and of each (word, position) pair. A
    deletion removes one term, and an empty gap replaces all later terms with those for the next
    position.
    """
    n = F.size("hashes")

    def hash_term(word: Column, position: Column) -> Column:
        return F.xxhash64(word, position)

    def build_shift_deltas(shift: int) -> Column:
        def shift_delta(word: Column, position: Column) -> Column:
            return hash_term(word, position + shift).bitwiseXOR(
                hash_term(word, position + shift + 1)
            )

        return _suffix_xors(
            F.array_append(F.transform("hashes", shift_delta), F.lit(0).cast("long"))
        )

    def expand_variants(key: Column, start: Column, shift: int, gaps: int) -> Column:
        if not gaps:
            return F.array(key.bitwiseXOR(F.xxhash64(n + shift)))

        def delete_word(position: Column) -> Column:
            updated_key = key.bitwiseXOR(
                hash_term(F.get("hashes", position), position + shift)
            )
            return expand_variants(updated_key, position + 1, shift, gaps - 1)

        def insert_gap(position: Column) -> Column:
            return expand_variants(
                key.bitwiseXOR(F.get(f"moved_{shift}", position)),
                position,
                shift + 1,
                gaps - 1,
            )

        positions = F.sequence(start, n)
        deletion_keys = F.transform(F.slice(positions, 1, n - start), delete_word)
        return F.flatten(F.concat(deletion_keys, F.transform(positions, insert_gap)))

    hashes = F.transform("words", lambda word: F.xxhash64(word))
    lines = candidates.select("id", prevent_inlining(hashes).alias("hashes"))
    zero = F.lit(0).cast("long")
    line_hash = F.aggregate(
        F.transform("hashes", hash_term), zero, lambda acc, x: acc.bitwiseXOR(x)
    )
    lines = lines.withColumn("whole", prevent_inlining(line_hash))
    for shift in range(max_edits):
        lines = lines.withColumn(
            f"moved_{shift}", prevent_inlining(build_shift_deltas(shift))
        )
    keys = expand_variants(F.col("whole"), F.lit(0), 0, max_edits)
    return store(lines.select("id", F.explode_outer(keys).alias("variant")))


def _suffix_xors(values: Column) -> Column:
    """XOR each element with all later elements, using a scan that doubles its stride each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        shifted = F.slice(acc, F.pow(2, step).cast("int") + 1, F.size(acc))
        return F.zip_with(acc, shifted, lambda x, y: x.bitwiseXOR(zero_if_null(y)))

    steps = F.sequence(F.lit(0), F.length(F.bin(F.size("hashes"))) - 1)
    return F.aggregate(steps, values, scan_step)


def _verify_edit_distance(
    pairs: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Keep the pairs whose words are within `max_edits` edits, ruling out hash collisions.

    Skipping a common prefix never costs an edit, so only three edits need trying at each mismatch.
    """
    words = candidates.select("place", "words")
    pairs = pairs.join(words.toDF("place", "a"), "place")
    pairs = lookup_join(pairs, words.toDF("earlier", "b"), ["earlier"])
    for _ in range(max_edits):
        word_matches = F.array_append(
            F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), False
        )
        pairs = pairs.withColumn(
            "mismatch", F.array_position(word_matches, False).cast("int")
        )
        edits = [
            F.struct(
                *(_slice_after_mismatch(side, skip) for side, skip in zip("ab", skips))
            )
            for skips in ((1, 1), (1, 0), (0, 1))
        ]
        pairs = pairs.select("place", "earlier", F.inline_outer(F.array(*edits)))
    return pairs.filter(F.col("a") == F.col("b")).select("place", "earlier").distinct()


def _slice_after_mismatch(side: str, skip: int) -> Column:
    return F.slice(side, F.col("mismatch") + skip, F.size(side)).alias(side)


def _keep_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs more than once. Unlike a window, a join can split a skewed key."""
    return lookup_join(
        df, df.groupBy(key).count().filter(F.col("count") > 1), [key], "left_semi"
    )


def _words(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)


def _encode_line_position() -> Column:
    line_number = F.unhex(F.lpad(F.hex("line"), 2 * _NUMBER_BYTES, "0"))
    return F.concat("key", line_number).alias("place")


def _decode_line_position(position_col: str) -> list[Column]:
    line_number = F.conv(
        F.hex(F.substring(position_col, _KEY_BYTES + 1, _NUMBER_BYTES)), 16, 10
    )
    return [
        F.substring(position_col, 1, _KEY_BYTES).alias("key"),
        line_number.cast("int").alias("line"),
    ]
