"""Test helpers and small corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokemart.llm.corpus import TABLE_SCHEMAS

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "size",
    "count",
    "rank",
    "lines",
    "removed",
    "pattern",
    "address",
    "shard",
    "fingerprint",
    "kind",
    "value",
    "peers",
    "payload",
    "query",
    "a.b",
)


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        num_partitions
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df: DataFrame, *excluded_columns: str) -> None:
    quoted_names = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in excluded_columns
    ]
    assert {tuple(row) for row in df.select(*quoted_names).collect()} == {
        ("mine",) * len(quoted_names)
    }


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def generate_text(seed: int, num_words: int, line_words: int = 0) -> str:
    """Generate random words of a few syllables, some non-ASCII, optionally split into lines."""
    rng = random.Random(seed)
    syllables = "an be ci do él fu ga hi jo ku la mé no pö qu ri su ta ve wi".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    step = line_words or num_words or 1
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and long texts, and duplicate rows and ids."""
    return [
        (9001, None, "en", "web"),
        (9002, "", "en", "web"),
        (9003, " \t\n\x0b\x0c\r ", "en", "web"),
        (9004, generate_text(9004, 40), None, "web"),
        (9005, generate_text(9005, 40), "en", None),
        (None, generate_text(9006, 40), "en", "web"),
        (None, None, None, None),
        (9007, generate_text(9007, 60_000), "en", "web"),
        (9008, generate_text(9008, 30), "en", "web"),
        (9008, generate_text(9008, 30), "en", "web"),
        (9009, generate_text(9009, 30), "en", "web"),
        (9009, generate_text(9010, 30), "en", "web"),
        (-(2**63), "Ünï\u00a0code\u2003SPACES stay\x1cinside 😀 words", "en", "web"),
        (2**63 - 1, "one", "en", "web"),
    ]
