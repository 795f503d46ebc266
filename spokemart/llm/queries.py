"""Queries that run each corpus operator on a full table with its production parameters."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokemart.llm.corpus import read_corpus, utf8_bytes
from spokemart.llm.line_dedup import dedup_lines
from spokemart.llm.mixing import plan_mix
from spokemart.llm.packing import pack_pieces
from spokemart.llm.pii import find_personal_data
from spokemart.llm.pii_labelers import BASE_KINDS
from spokemart.llm.quality import assess_quality
from spokemart.llm.quotas import Source
from spokemart.llm.simhash import near_duplicate_groups
from spokemart.llm.suffix_dedup import remove_duplicate_spans
from spokemart.llm.tokens import tokenize_into_pieces
from spokemart.llm.top_k import quantize, top_inner_products
from spokemart.llm.url_filter import (
    ALLOW,
    BLOCK,
    default_rules,
    classify_urls,
    site_rule,
)
from spokemart.llm.warc import read_records, write_archive
from spokemart.storage.scratch import resolve_output_folder

SITE_RULES = (
    site_rule(BLOCK, "net", "/"),
    site_rule(ALLOW, "example.net", "/en/"),
    site_rule(BLOCK, "example.com", "/de/"),
    site_rule(ALLOW, "org", "/fr/"),
)


def cycling_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spans of 50+ bytes duplicated from earlier documents, and hash the remaining text."""
    docs = remove_duplicate_spans(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    zero = F.lit(0).cast("long")
    removed_bytes = F.aggregate(
        "spans", zero, lambda total, span: total + span["end"] - span["start"]
    )
    return docs.select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and return its records."""
    archive_dir = resolve_output_folder(spark, output_dir)
    write_archive(read_corpus(spark, data_dir, "pages"), archive_dir)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
    )
    return read_records(spark, archive_dir).select(*columns)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are within one word edit of an earlier line."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines_removed", "text")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th quantised embedding."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", quantize("embedding"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix capped at three epochs."""
    mix_plan = plan_mix(read_corpus(spark, data_dir, "documents"), cycling_weights)
    allocation = F.col("uses")[0]
    return mix_plan.select(
        "doc_id",
        "size",
        allocation["source_size"].alias("source_size"),
        allocation["target"].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences; return placements and token id CRC-32s."""
    pieces = tokenize_into_pieces(read_corpus(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching site rule or pattern."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, [*SITE_RULES, *default_rules()]).drop("url")


def adaptive_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, filter decision and outlier signals."""
    assessed = assess_quality(read_corpus(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    outliers = F.array_join("outliers", ",").alias("outliers")
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", outliers)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    docs = find_personal_data(read_corpus(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    return docs.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
