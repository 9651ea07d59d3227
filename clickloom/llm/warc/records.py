"""Build and parse individual WARC records. Headers are deterministic and never depend on the clock or randomness."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
WARCINFO = "warcinfo"
# Extension fields (allowed by the standard): the page id, and the id of the original page that a revisit refers to.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
NO_URL = "about:invalid#no-url"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7F]")
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchive(ValueError):
    """Raised when an archive is truncated, malformed, or inconsistent with its digests or manifest."""


def digest(data: bytes) -> str:
    """Return the labelled base32 SHA-1 digest used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_record(
        WARCINFO,
        _record_id(file_name),
        date,
        fields,
        b"format: WARC File Format 1.1\r\n",
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a record from a page's `page_id`, `url`, `payload` and `copy` (its row number among exact duplicates).

    The result is a response record, or a revisit of `original` if that is set. A revisit stores only HTTP headers.
    """
    payload = page["payload"]
    original = page["original"]
    payload_digest = digest(payload)
    record_id = _record_id(page["page_id"], page["url"], payload_digest, page["copy"])
    fields = {
        "WARC-Target-URI": _target_uri(page["url"]),
        PAGE_ID: page["page_id"],
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if original is None:
        return _build_record(RESPONSE, record_id, date, fields, http_headers + payload)
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], payload_digest, 1
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return _build_record(REVISIT, record_id, date, fields, http_headers)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return (
        _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url) if url else NO_URL
    )


def _format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _build_record(
    record_type: str,
    record_id: str,
    date: str,
    fields: Mapping[str, object],
    block: bytes,
) -> bytes:
    record_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    block_headers = {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    return (
        _format_headers("WARC/1.1", record_headers | block_headers)
        + block
        + _BLANK_LINE
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record in an uncompressed stream. Header names are lowercased."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchive(f"a record begins with {version[:40]!r}")
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        headers = _parse_headers(lines)
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise CorruptArchive(
                f"record {headers.get('warc-record-id')} does not end where its length says"
            )
        _verify_digest(headers, "warc-block-digest", block)
        yield headers, block


def parse_page_record(headers: Mapping[str, str], block: bytes) -> dict:
    """Parse a response or revisit record into a page row. A revisit has the payload size and digest, but no payload."""
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["warc-type"] == RESPONSE
    if is_response:
        _verify_digest(headers, "warc-payload-digest", payload)
    content_length = _parse_headers(http_headers.split(b"\r\n")[1:]).get(
        "content-length"
    )
    url = headers.get("warc-target-uri")
    return {
        "page_id": _parse_optional_int(headers.get(PAGE_ID.lower())),
        "url": None if url == NO_URL else url,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get(REFERS_TO_PAGE_ID.lower())),
        "payload_bytes": (
            len(payload) if is_response else _parse_optional_int(content_length)
        ),
        "payload_digest": headers.get("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload": payload if is_response else None,
    }


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None


def _verify_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    if headers.get(name, "").startswith("sha1:") and headers[name] != digest(data):
        raise CorruptArchive(
            f"record {headers.get('warc-record-id')} differs from its {name}"
        )
