"""Read and write deterministic, sharded web archives (WARC).

Pages are range-partitioned and sorted by URL. One task writes each range, rolling over to a new
file by compressed size. Files are renamed to their final names only when complete, and the archive
is committed by writing its manifest.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokemart.llm.corpus import Batches, sortable_hex, store, utf8_bytes
from spokemart.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_page_records,
)
from spokemart.operators.joins import lookup_join
from spokemart.sources.file_tasks import open_file_system
from spokemart.storage.folders import Folder

MANIFEST = "manifest.jsonl"

# These cap the sample collected for range bounds at about 400,000 sort keys, each under 300 bytes.
MAX_SHARDS = 50_000
_SAMPLES_PER_SHARD = 8
_SORTED_URL_BYTES = 256

_HEADER_BYTES, _BATCH_BYTES = 500, 4_000_000
_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string"
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 10**9,
    min_shards: int = 32,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a folder and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    a response record and the others become revisit records. A file exceeds `file_bytes` only if a
    single record does. The output bytes depend only on the pages and these parameters, not on
    partitioning or retries, so a failed run is safe to retry. Raises FileExistsError if the folder
    already has a manifest.

    Null html is written as an empty payload, and payloads are never truncated. Null ids and
    malformed or null URLs round-trip unchanged. Duplicate rows each get a record; all rows tied for
    the largest id are responses, and null ids sort lowest. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.exists(MANIFEST):
        raise FileExistsError(f"{folder.path} already holds an archive.")
    pages = pages.select(
        F.col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    pages = pages.withColumn("key", _sort_key())
    metadata_columns = {
        "size": F.length("payload"),
        "digest": F.unhex(F.sha2("payload", 256)),
    }
    metadata = store(pages.withColumns(metadata_columns).drop("payload"))

    # Union the revisit markers with the pages instead of joining, to shuffle payloads only once.
    rows = pages.unionByName(
        _find_revisits(metadata, min_revisit_bytes), allowMissingColumns=True
    )
    # Pages compress about 5x, so a shard fills about two files.
    bounds = _range_bounds(metadata, 10 * file_bytes, min_shards)
    rows = rows.withColumn("shard", _assign_shard(pages.sparkSession, bounds))
    ordered = rows.repartitionById(len(bounds) + 1, "shard")
    ordered = ordered.sortWithinPartitions("key", F.col("original").isNull())
    files = store(
        ordered.mapInArrow(
            partial(_write_shards, folder.path, date, file_bytes), _MANIFEST_SCHEMA
        )
    )

    manifest = "".join(
        json.dumps(row.asDict()) + "\n" for row in sorted(files.collect())
    )
    if not folder.write_if_absent(MANIFEST, manifest):
        raise FileExistsError(f"Another run has committed an archive in {folder.path}.")
    return read_manifest(pages.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each archive `file` with its number of page `records`, size in `bytes` and `sha256`."""
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .option("mode", "FAILFAST")
        .json(f"{path}/{MANIFEST}")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from the files listed in the manifest.

    Only responses have a payload. Digests and record counts are validated, and a corrupt or
    missing file fails the read.
    """
    manifest = read_manifest(spark, path)
    num_files, total_bytes = manifest.agg(F.count("*"), F.sum("bytes")).first()
    num_tasks = min(
        num_files,
        max(spark.sparkContext.defaultParallelism, (total_bytes or 0) // 2**25),
    )
    read_partition = partial(_read_files, Folder(spark, path).path)
    return manifest.repartition(max(1, num_tasks)).mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages as `page_id`, `url` and `html`, resolving revisits to their original payloads."""
    records = store(read_records(spark, path))
    responses = records.where(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    revisits = records.drop("payload").join(originals, "refers_to_record")
    html = F.col("payload").cast("string").alias("html")
    return responses.unionByName(revisits).select("page_id", "url", html)


def _sort_key() -> Column:
    """Build a binary sort key from URL and id, so that even a single URL can span many ranges."""
    tiebreaker = F.xxhash64("url", F.col("url").isNull(), "payload")
    suffix = F.concat_ws(
        "", F.lit("\0"), sortable_hex(F.col("page_id")), sortable_hex(tiebreaker)
    )
    return F.concat(
        F.substring(utf8_bytes("url"), 1, _SORTED_URL_BYTES), suffix.cast("binary")
    )


def _find_revisits(metadata: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return a marker row (`key`, `original`) for each page to be written as a revisit."""
    eligible = metadata.where(F.col("size") >= min_revisit_bytes)
    originals = eligible.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    duplicates = lookup_join(eligible, originals.where(F.col("pages") > 1), ["digest"])
    is_original = F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return duplicates.where(~is_original).select("key", "original")


def _range_bounds(
    metadata: DataFrame, shard_bytes: int, min_shards: int
) -> list[bytes]:
    """Compute boundary keys for ranges of similar size, sampling by hash for determinism."""
    weight = F.col("size") + _HEADER_BYTES
    total_bytes = metadata.agg(F.sum(weight)).first()[0] or 0
    num_shards = min(max(total_bytes // shard_bytes, min_shards, 1), MAX_SHARDS)
    sample_interval = total_bytes // (num_shards * _SAMPLES_PER_SHARD) + 1
    sample = metadata.where(
        F.pmod(F.xxhash64("key"), F.lit(sample_interval)) < weight
    ).select("key")
    keys = sorted(bytes(row.key) for row in sample.distinct().collect())
    return (
        sorted({keys[len(keys) * i // num_shards] for i in range(1, num_shards)})
        if keys
        else []
    )


def _assign_shard(spark: SparkSession, bounds: list[bytes]) -> Column:
    broadcast_bounds = spark.sparkContext.broadcast(bounds)

    def lookup_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_left(broadcast_bounds.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    return F.arrow_udf(lookup_shard, "int")("key")


def _write_shards(path: str, date: str, file_bytes: int, batches: Batches) -> Batches:
    fs, base = open_file_system(path)
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        fs.create_dir(base)
        records = _records(shard_rows, date)
        record, file_counter = next(records), count()
        while record:
            name = f"pages-{shard:05}-{next(file_counter):05}.warc.gz"
            temp_path = f"{base}/_{name}.{uuid.uuid4().hex}.open"
            warcinfo = build_warcinfo_record(name, date)
            digest, num_records = hashlib.sha256(warcinfo), 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as stream:
                size = stream.write(warcinfo)
                while record and (not num_records or size + len(record) <= file_bytes):
                    size += stream.write(record)
                    digest.update(record)
                    record, num_records = next(records, None), num_records + 1
            fs.move(temp_path, f"{base}/{name}")
            entry = {
                "file": name,
                "records": num_records,
                "bytes": size,
                "sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([entry])


def _records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Yield a WARC record per page. Rows must be sorted by key, with revisit markers first."""
    for _, group in groupby(rows, itemgetter("key")):
        original, duplicate_counter = None, count()
        for row in group:
            if row["original"]:
                original = row["original"]
            else:
                yield build_page_record(row, original, next(duplicate_counter), date)


def _read_files(path: str, batches: Batches) -> Batches:
    fs, base = open_file_system(path)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        buffer, buffered_bytes, num_records = [], 0, 0
        with fs.open_input_stream(
            f"{base}/{entry['file']}", compression=None
        ) as stream:
            for num_records, record in enumerate(
                read_page_records(gzip.open(stream)), 1
            ):
                buffer.append(record | {"file": entry["file"]})
                buffered_bytes += record["payload_bytes"] + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
                    buffer, buffered_bytes = [], 0
        if num_records != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {num_records} of its {entry['records']} records."
            )
        yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
