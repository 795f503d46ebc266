"""PII detection using weak supervision.

Scanners extract candidate spans. Pattern, gazetteer and context labeling functions vote on each,
expectation-maximisation estimates their accuracies from their agreement, and the resulting soft
labels train the final span classifier. All row-level processing uses built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.columns import prevent_inlining
from spokemart.llm.corpus import join_by_document_key, document_key, store, unwrap_rows
from spokemart.llm.pii_labelers import KINDS, SCANNERS, Scanner, is_valid, votes
from spokemart.llm.weak_supervision import (
    estimate_accuracies,
    predict_probability,
    train_classifier,
)

CONTEXT_CHARS = 40

# The lowest feature indices encode each kind and its votes; hashed words and shapes share the rest.
_FEATURES, _FEATURES_PER_KIND = 4096, 16


def find_personal_data(
    docs: DataFrame, threshold: float = 0.6, max_examples: int = 20_000
) -> DataFrame:
    """Add a `spans` column of detected PII: `start`, `end`, `kind`, `is_base` and `chance`.

    Offsets are in code points with an exclusive end, and spans are sorted by start, then by `KINDS`
    order. Base spans (well-formed emails, IPv4 addresses, Luhn-valid cards and international phone
    numbers) are always included. Other spans are included if their predicted probability, `chance`,
    is at least `threshold` and no other span contains them. Labeler accuracies are estimated on all
    spans, and the classifier is trained on at most `max_examples` of them.

    Null or empty texts have no spans, and texts are scanned in full in linear time. Duplicate rows
    and rows with null ids each get their spans. An existing `spans` column is overwritten; all
    other columns are preserved. Empty input returns an empty result.
    """
    spans = store(label_spans(docs))
    weights = train_classifier(
        spans, estimate_accuracies(spans), _FEATURES, max_examples
    )
    spans = spans.withColumn("chance", prevent_inlining(predict_probability(weights)))
    spans = spans.filter(F.col("is_base") | (F.col("chance") >= threshold))

    span_window = Window.partitionBy("key").orderBy(
        "start", F.desc("end"), F.desc("is_base"), "kind"
    )
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "is_inside", F.coalesce(max_prev_end >= F.col("end"), F.lit(False))
    )
    span = F.struct("start", "end", "kind", "is_base", "chance").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", _kind_index(), span)))[
        "span"
    ]
    spans_by_doc = spans.filter(F.col("is_base") | ~F.col("is_inside")).groupBy("key")
    joined = join_by_document_key(
        docs, store(spans_by_doc.agg(sorted_spans.alias("spans")))
    )
    return unwrap_rows(joined, spans=F.coalesce("spans", F.array()))


def label_spans(docs: DataFrame) -> DataFrame:
    """Return the candidate spans with their labeler `votes` and classifier `features`."""
    labeler_votes = votes()
    spans = _extract_candidate_spans(docs).withColumn(
        "votes", prevent_inlining(F.array(*labeler_votes.values()))
    )
    is_base = F.col("from_base") & F.coalesce(is_valid(), F.lit(True))
    features = _feature_indices(len(labeler_votes)).alias("features")
    return spans.filter(is_base | ~F.col("from_base")).select(
        "key",
        "start",
        "end",
        "kind",
        F.col("from_base").alias("is_base"),
        "votes",
        features,
    )


def _extract_candidate_spans(docs: DataFrame) -> DataFrame:
    """Extract each scanner's matches with their offsets and surrounding context.

    Splitting on the pattern yields the gaps; offsets are running sums of gap and match lengths.
    """

    def extract_matches(scanner: Scanner) -> Column:
        can_match = F.col("has_digit") if scanner.needs_digit else F.lit(True)
        values = F.regexp_extract_all("text", F.lit(scanner.pattern), 0).alias("value")
        gaps = F.split("text", scanner.pattern).alias("gap")
        return F.when(
            can_match & F.col("text").rlike(scanner.pattern), F.arrays_zip(values, gaps)
        )

    texts = docs.select(document_key(), "text")
    texts = texts.withColumn(
        "has_digit", prevent_inlining(F.col("text").rlike("[0-9]"))
    )
    scans = F.posexplode_outer(F.array(*map(extract_matches, SCANNERS))).alias(
        "scanner", "matches"
    )
    segments = texts.select("key", scans).select(
        "key", "scanner", F.posexplode("matches")
    )
    gap = F.col("col.gap")
    context_chars = F.lit(CONTEXT_CHARS)
    segments = segments.select(
        "key",
        "scanner",
        "pos",
        "col.value",
        F.length(gap).alias("skipped"),
        F.right(gap, context_chars).alias("before"),
        F.left(gap, context_chars).alias("opening"),
    )
    match_window = Window.partitionBy("key", "scanner").orderBy("pos")
    end = F.sum(F.col("skipped") + F.length("value")).over(match_window)
    span_columns = {
        "start": end - F.length("value"),
        "end": end,
        "after": F.lead("opening").over(match_window),
        "kind": F.get(F.lit([scanner.kind for scanner in SCANNERS]), "scanner"),
        "from_base": F.get(F.lit([scanner.is_base for scanner in SCANNERS]), "scanner"),
    }
    return (
        store(segments)
        .distinct()
        .withColumns(span_columns)
        .filter(F.col("value").isNotNull())
    )


def _feature_indices(num_labelers: int) -> Column:
    """Return sparse feature indices for a span's kind, votes, word shape and adjacent words."""
    kind_offset = _kind_index() * _FEATURES_PER_KIND
    num_reserved = len(KINDS) * _FEATURES_PER_KIND
    vote_features = [
        F.when(F.col("votes")[labeler] == vote, kind_offset + 2 * labeler + slot)
        for labeler in range(num_labelers)
        for slot, vote in ((1, -1), (2, 1))
    ]
    shape = F.col("value")
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]+", "9")):
        shape = F.regexp_replace(shape, pattern, replacement)
    prev_word = F.lower(F.regexp_extract("before", r"(\S+)\s*$", 1))
    next_word = F.lower(F.regexp_extract("after", r"^\s*(\S+)", 1))
    hashed_features = [
        num_reserved
        + F.pmod(F.hash("kind", F.lit(index), feature), F.lit(_FEATURES - num_reserved))
        for index, feature in enumerate((shape, prev_word, next_word))
    ]
    return F.array_compact(F.array(kind_offset, *vote_features, *hashed_features))


def _kind_index() -> Column:
    return (F.array_position(F.lit(list(KINDS)), F.col("kind")) - 1).cast("int")
