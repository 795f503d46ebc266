import base64
import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from spokemart.llm.warc import MANIFEST, read_pages, read_records, write_archive
from tests.llm.support import (
    collect_multiset,
    generate_text,
    table,
    add_conflicting_columns,
)

SHARED_TEXT = "é" * 500

# Pages containing WARC and HTTP syntax are synthetic adversarial inputs for the reader.
PAGES = [
    *(
        (n, f"https://site{n % 7}.example/{n}", generate_text(n, 50 + n))
        for n in range(100, 200)
    ),
    (1, "https://z.example/", SHARED_TEXT),
    (2, None, SHARED_TEXT),
    (None, "https://y.example/", SHARED_TEXT),
    (3, "https://a.example/", SHARED_TEXT),
    (3, "https://a.example/", SHARED_TEXT),
    (4, "https://a.example/", "x" * 999),
    (5, "https://a.example/", "x" * 999),
    (6, "", None),
    (7, "http://ü.example/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\0"),
    (8, "https://long.example/" + "p" * 5000, generate_text(8, 60_000)),
    (None, None, None),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = add_conflicting_columns(table(spark, "pages", PAGES))
    write_archive(pages_df, str(archive_dir), file_bytes=10_000, min_shards=4)
    return archive_dir


def read_folder_contents(directory: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in directory.glob("[!.]*")}


def copy_archive(source_dir: Path, target_dir: Path, *excluded_files: str) -> str:
    for name, content in read_folder_contents(source_dir).items():
        if name not in excluded_files:
            (target_dir / name).write_bytes(content)
    return str(target_dir)


def test_round_trip_preserves_pages(spark, archive):
    expected = Counter((page_id, url, html or "") for page_id, url, html in PAGES)
    assert collect_multiset(read_pages(spark, str(archive))) == expected


def test_large_duplicate_payloads_become_revisit_records_referencing_max_page_id(
    spark, archive
):
    def build_expected_record(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == SHARED_TEXT and page_id != 3
        type_and_reference = ("revisit", 3) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    expected = Counter(build_expected_record(*page) for page in PAGES)
    assert collect_multiset(read_records(spark, str(archive)), *columns) == expected


def test_files_are_sorted_split_by_size_and_listed_in_manifest(spark, archive):
    files = read_folder_contents(archive)
    manifest = spark.read.json(str(archive / MANIFEST)).collect()
    assert [row.file for row in manifest] == sorted(files.keys() - {MANIFEST})
    assert len(manifest) > len({row.file.split("-")[1] for row in manifest}) > 1
    for row in manifest:
        assert row.sha256 == hashlib.sha256(files[row.file]).hexdigest()
        assert row.bytes == len(files[row.file]) and (
            row.bytes <= 10_000 or row.records == 1
        )
    content = b"".join(gzip.decompress(files[row.file]) for row in manifest)
    urls = re.findall(rb"\nWARC-Target-URI: (https://.*)\r", content)
    record_ids = re.findall(rb"\nWARC-Record-ID: (.*)\r", content)
    assert urls == sorted(urls)
    assert len(set(record_ids)) == len(PAGES) + len(manifest)
    assert set(re.findall(rb"\nWARC-Refers-To: (.*)\r", content)) < set(record_ids)


def test_content_lengths_and_digests_conform_to_warc_spec(archive):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive.glob("*.gz")
    )
    while content:
        header, content = content.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
        digest = base64.b32encode(hashlib.sha1(content[:length]).digest())
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Block-Digest: sha1:" + digest in header
        )
        assert content[length : length + 4] == b"\r\n\r\n"
        content = content[length + 4 :]


def test_rerun_writes_identical_bytes_with_different_partitioning(
    spark, archive, tmp_path
):
    partial_archive_dir = copy_archive(
        archive, tmp_path, MANIFEST, "pages-00001-00000.warc.gz"
    )
    pages_df = table(spark, "pages", PAGES[::-1]).repartition(5)
    write_archive(pages_df, partial_archive_dir, file_bytes=10_000, min_shards=4)
    assert read_folder_contents(tmp_path) == read_folder_contents(archive)
    with pytest.raises(FileExistsError):
        write_archive(pages_df, partial_archive_dir)


def test_read_fails_on_corrupt_record(spark, archive, tmp_path):
    file = Path(copy_archive(archive, tmp_path), "pages-00001-00000.warc.gz")
    # Corrupt the HTTP status line to trigger a digest mismatch.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"200 OK", b"201 OK"))
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert write_archive(table(spark, "pages", []), str(tmp_path)).collect() == []
    assert read_records(spark, str(tmp_path)).collect() == []
