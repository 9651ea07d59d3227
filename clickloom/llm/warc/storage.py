"""Archive files, which tasks reach through Arrow's file systems (local or mounted, S3, GCS, HDFS)."""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

from clickloom.llm.warc.records import (
    RESPONSE,
    REVISIT,
    CorruptArchive,
    build_warcinfo_record,
    parse_page_record,
    build_page_record,
    read_records,
)

MANIFEST_NAME = "manifest.jsonl"
MANIFEST_SCHEMA = "file_name string, n_pages bigint, n_bytes bigint, sha256 string, first_page_id bigint, last_page_id bigint"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    """`folder` is a qualified Hadoop path, which is not percent-encoded and calls S3 `s3a`."""
    scheme, _, rest = folder.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}/{quote(name)}"
    )


@dataclass(frozen=True)
class ShardWriter:
    """Writes a shard's pages into files of at most `max_file_bytes`, one gzip member per record.

    A file gets its name only when it is complete. Its bytes depend on nothing but the pages, so it does not matter
    which attempt of a task renames last.
    """

    folder: str
    date: str
    max_file_bytes: int

    def write(self, shard: int, pages: Iterable[Mapping]) -> Iterator[dict]:
        """Write the sorted `pages`, and give each file's `MANIFEST` row. An oversized page has a file to itself."""
        members = (
            (page["page_id"], _compress(build_page_record(page, self.date)))
            for page in pages
        )
        waiting, number = next(members, None), 0
        while waiting:
            name = f"pages-{shard:06d}-{number:04d}.warc.gz"
            entry, waiting = self._write_file(name, waiting, members)
            number += 1
            yield entry

    def _write_file(
        self, name: str, waiting: tuple | None, members: Iterator[tuple]
    ) -> tuple[dict, tuple | None]:
        file_system, path = _resolve_path(self.folder, name)
        draft = f"{path}.{uuid.uuid4().hex}.open"
        opening = _compress(build_warcinfo_record(name, self.date))
        entry = {
            "file_name": name,
            "n_pages": 0,
            "n_bytes": len(opening),
            "first_page_id": waiting[0],
        }
        checksum = hashlib.sha256(opening)
        with file_system.open_output_stream(draft, compression=None) as stream:
            stream.write(opening)
            while waiting and (
                not entry["n_pages"]
                or entry["n_bytes"] + len(waiting[1]) <= self.max_file_bytes
            ):
                entry["last_page_id"], member = waiting
                stream.write(member)
                checksum.update(member)
                entry["n_pages"] += 1
                entry["n_bytes"] += len(member)
                waiting = next(members, None)
        file_system.move(draft, path)
        return entry | {"sha256": checksum.hexdigest()}, waiting


def _compress(record: bytes) -> bytes:
    return zlib.compress(record, wbits=_GZIP_FRAMING)


class _ChecksumReader:
    """A stream that keeps the SHA-256 of what has been read from it."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.checksum.update(data)
        return data


def read_file(folder: str, entry: Mapping) -> Iterator[dict]:
    """The pages in the file of a `MANIFEST` row, one at a time.

    Records have no digest of their own headers, so only the manifest's checksum shows a changed address or id.
    """
    file_system, path = _resolve_path(folder, entry["file_name"])
    page_count = 0
    with file_system.open_input_stream(path, compression=None) as raw, gzip.open(
        read := _ChecksumReader(raw)
    ) as stream:
        try:
            for headers, block in read_records(stream):
                if headers.get("warc-type") in (RESPONSE, REVISIT):
                    page_count += 1
                    yield parse_page_record(headers, block) | {
                        "file_name": entry["file_name"]
                    }
        except (CorruptArchive, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchive(f"{path}: {error}") from error
    if page_count != entry["n_pages"]:
        raise CorruptArchive(
            f"{path} holds {page_count} pages, and the manifest says {entry['n_pages']}"
        )
    if read.checksum.hexdigest() != entry["sha256"]:
        raise CorruptArchive(f"{path} differs from its checksum in the manifest")
