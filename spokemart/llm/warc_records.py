"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as its own gzip member.

Headers are derived only from the record's content and a given date, so output is deterministic.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from io import BytesIO
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

_VERSION, _END = b"WARC/1.1\r\n", b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _record(
        headers,
        _encode_headers({"software": "spokemart", "format": "WARC File Format 1.1"}),
    )


def build_page_record(
    page: Mapping, original: Mapping | None, duplicate_index: int, date: str
) -> bytes:
    """Build a response record with the page's `payload`, or a revisit of `original` if given.

    `duplicate_index` distinguishes identical pages, which would otherwise share a record id.
    """
    payload = page["payload"]
    digest = _digest(page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            date, page["page_id"], page["url"], digest, duplicate_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        "Page-Id": json.dumps(page["page_id"]),
    }
    if headers["WARC-Target-URI"] != page["url"]:
        headers["Page-Url"] = json.dumps(page["url"])
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest, 0
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-Id": json.dumps(original["page_id"]),
        }
    http_headers = _encode_headers(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    return _record(
        headers,
        b"HTTP/1.1 200 OK\r\n%s\r\n%s" % (http_headers, b"" if original else payload),
    )


def read_page_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream.

    Raises ValueError if a record is corrupt.
    """
    while first_line := stream.readline():
        if first_line != _VERSION:
            raise ValueError("A record does not begin with the WARC version.")
        headers = _read_headers(stream)
        block = stream.read(int(headers["Content-Length"]))
        if (
            _digest(block) != headers["WARC-Block-Digest"]
            or stream.read(len(_END)) != _END
        ):
            raise ValueError(
                f"Record {headers['WARC-Record-ID']} does not match its digest."
            )
        if headers["WARC-Type"] == "warcinfo":
            continue
        message = BytesIO(block)
        message.readline()
        http_headers = _read_headers(message)
        exact_url = headers.get("Page-Url")
        yield {
            "page_id": json.loads(headers["Page-Id"]),
            "url": json.loads(exact_url) if exact_url else headers["WARC-Target-URI"],
            "record_id": headers["WARC-Record-ID"],
            "record_type": headers["WARC-Type"],
            "refers_to": json.loads(headers.get("Refers-To-Page-Id", "null")),
            "refers_to_record": headers.get("WARC-Refers-To"),
            "payload_bytes": int(http_headers["Content-Length"]),
            "payload_digest": b32decode(
                headers["WARC-Payload-Digest"].removeprefix("sha1:")
            ).hex(),
            "payload": message.read() if headers["WARC-Type"] == "response" else None,
        }


def _record(headers: dict, block: bytes) -> bytes:
    header_bytes = _encode_headers(
        headers | {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    )
    return zlib.compress(
        b"".join([_VERSION, header_bytes, b"\r\n", block, _END]), wbits=31
    )


def _encode_headers(fields: Mapping[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().decode().removesuffix("\r\n"), "")
    return dict(line.split(": ", 1) for line in lines)


def _digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, or return `about:blank` if it is null or empty."""
    return quote(url, safe=punctuation) if url else "about:blank"
