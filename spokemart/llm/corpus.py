"""Shared helpers for the corpus operators: table schemas, document keys and materialization."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from spokemart.functions.columns import ColumnOrName
from spokemart.operators.joins import lookup_join
from spokemart.session import temporary_settings
from spokemart.storage.scratch import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>",
}

# Words are delimited by ASCII whitespace only, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

Batches = Iterator[pa.RecordBatch]

_MATERIALIZE_CONF = {
    # Materialized results are never recomputed, so shuffle file cleanup need not wait for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS` from the file or directory `<name>.parquet`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, so that it survives executor loss.

    Two session settings are overridden during the write and restored afterwards.
    """
    with temporary_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package together with its code, using cloudpickle.

    A plain broadcast would require the executors to import the package.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def utf8_bytes(text: ColumnOrName) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def sortable_hex(number: Column) -> Column:
    """Encode a bigint as 16 hex digits that preserve numeric sort order."""
    return F.lpad(F.hex(number.cast("long").bitwiseXOR(LONG_MIN)), 16, "0")


def document_key() -> Column:
    """Build a non-null 16-byte key that distinguishes documents even with duplicate or null ids.

    Keys sort by `doc_id`, nulls last, and then by a hash of the text. Rows with the same id and
    the same text have the same key.
    """
    id_hex = sortable_hex(F.coalesce("doc_id", F.lit(LONG_MAX)))
    return F.unhex(F.concat(id_hex, sortable_hex(F.xxhash64("doc_id", "text")))).alias(
        "key"
    )


def wrap_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct alongside `columns`, to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct. Each result replaces the column of the same name or is appended."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def join_by_document_key(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Wrap the documents and join them to `lookup_df` on the document `key`."""
    return lookup_join(wrap_rows(docs, document_key()), lookup_df, ["key"], how)


def group_by_partition_id(df: DataFrame, id_col: str) -> GroupedData:
    """Group by consecutive ids, assigned to partitions round-robin to avoid skew from hashing."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = df.withColumn(id_col, F.col(id_col).cast("int"))
    return keyed_df.repartitionById(num_partitions, id_col).groupBy(id_col)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start.nonzero()[0]


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
