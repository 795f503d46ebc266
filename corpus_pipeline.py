"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve their input columns. The first stage drops null and empty texts; null ids,
languages and sources are passed through, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokemart.llm.corpus import read_corpus, store
from spokemart.llm.line_dedup import drop_repeated_lines
from spokemart.llm.mixing import build_mix
from spokemart.llm.packing import pack_pieces
from spokemart.llm.quality import filter_by_quality
from spokemart.llm.queries import cycling_weights
from spokemart.llm.simhash import drop_near_duplicates
from spokemart.llm.tokens import tokenize_into_pieces


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are extreme outliers in their group."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines, recompute `n_chars`, and drop documents with no words left."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per SimHash cluster (three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match the target source weights."""
    return build_mix(docs, cycling_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token `ids` of each document chunk and its position in a 2,048-token sequence."""
    return pack_pieces(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
