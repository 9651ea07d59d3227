import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from clickloom.llm.warc import layout
from clickloom.llm.warc.archive import (
    query_warc_round_trip,
    read_archive,
    write_archive,
)
from clickloom.llm.warc.records import read_records
from clickloom.llm.warc.storage import ShardWriter
from clickloom.sources import files
from tests.comparing import assert_rows_equal
from tests.llm.samples import EDGE_CASE_TEXTS, get_physical_plan, read_rows, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
SMALL_SIZE_LIMITS = {"shard_bytes": 60_000, "max_file_bytes": 12_000}


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def generate_pages() -> list[tuple]:
    """Generate synthetic pages where every third page has the same error payload."""
    rng = random.Random(4)
    return [
        (
            page_id,
            f"https://example.org/{page_id}",
            rng.randbytes(400).hex() if page_id % 3 else "<h1>Gone</h1>",
        )
        for page_id in range(300)
    ]


def contents(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in directory.iterdir()
        if not path.name.startswith(".")
    }


def test_query_round_trips_every_page(spark, corpus):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_rows(corpus, "pages")
    }
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [
        (page_id, len(payload), base32_sha1(payload))
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_rows_equal(query_warc_round_trip(spark, corpus).drop("file_name"), expected)


def test_edge_case_payloads_and_urls_round_trip(spark, tmp_path):
    payloads = [*EDGE_CASE_TEXTS[1:], "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"]
    urls = {
        None: None,
        "": None,
        "http://é.example/a b\r\nWARC-Type: x": "http://é.example/a%20b%0D%0AWARC-Type:%20x",
    }
    rows = [
        (page_id, list(urls)[page_id % 3], html, "mine")
        for page_id, html in enumerate(payloads)
    ]
    archive_dir = str(tmp_path / "an archive #1 100%")
    write_archive(
        table(spark, f"{PAGE_SCHEMA}, payload string", rows),
        archive_dir,
        **SMALL_SIZE_LIMITS,
    )
    expected = [(page_id, urls[url], html.encode()) for page_id, url, html, _ in rows]
    assert_rows_equal(
        read_archive(spark, archive_dir).select("page_id", "url", "payload"), expected
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, hot_keys, min_revisit_bytes
):
    rows = [
        (1, "a", "same"),
        (5, None, "same"),
        (5, None, "same"),
        (None, "b", "same"),
        (2, "c", None),
        (3, "d", ""),
    ]
    write_archive(
        table(spark, PAGE_SCHEMA, rows),
        str(tmp_path),
        min_revisit_bytes=min_revisit_bytes,
    )
    duplicate_metadata = (4, base32_sha1(b"same"))
    empty_metadata = (0, base32_sha1(b""))
    expected = [
        (page_id, "revisit", 5, *duplicate_metadata) for page_id in (1, 5, None)
    ]
    expected += [
        (5, "response", None, *duplicate_metadata),
        (3, "response", None, *empty_metadata),
    ]
    expected += [
        (
            (2, "response", None, *empty_metadata)
            if min_revisit_bytes
            else (2, "revisit", 3, *empty_metadata)
        )
    ]
    df = read_archive(spark, str(tmp_path))
    assert_rows_equal(
        df.select(
            "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
        ),
        expected,
    )


def test_files_match_manifest_and_have_valid_order_size_and_references(spark, tmp_path):
    manifest = write_archive(
        table(spark, PAGE_SCHEMA, generate_pages()), str(tmp_path), **SMALL_SIZE_LIMITS
    )
    written_files = contents(tmp_path)
    assert sorted(written_files) == ["manifest.jsonl"] + [
        entry["file_name"] for entry in manifest
    ]
    assert 3 < len({entry["file_name"][:12] for entry in manifest}) < len(manifest)
    pages = []
    for entry in manifest:
        data = written_files[entry["file_name"]]
        assert entry["n_bytes"] == len(data) <= SMALL_SIZE_LIMITS["max_file_bytes"]
        assert entry["sha256"] == hashlib.sha256(data).hexdigest()
        with gzip.open(tmp_path / entry["file_name"]) as stream:
            warcinfo, *page_headers = [headers for headers, _ in read_records(stream)]
        assert (warcinfo["warc-type"], warcinfo["warc-filename"]) == (
            "warcinfo",
            entry["file_name"],
        )
        pages += page_headers
    assert [int(page["warc-page-id"]) for page in pages] == list(range(300))
    assert len({page["warc-record-id"] for page in pages}) == 300
    assert [page["warc-refers-to"] for page in pages[:297:3]] == [
        pages[297]["warc-record-id"]
    ] * 99


def test_interrupted_write_is_unreadable_and_retry_is_byte_identical(
    spark, tmp_path, monkeypatch
):
    baseline_dir = tmp_path / "first"
    retry_dir = tmp_path / "second"
    write_archive(
        table(spark, PAGE_SCHEMA, generate_pages()).coalesce(1),
        str(baseline_dir),
        **SMALL_SIZE_LIMITS,
    )
    reordered_df = table(spark, PAGE_SCHEMA, generate_pages()[::-1]).repartition(5)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *_: 1 / 0)
        write_archive(reordered_df, str(retry_dir), **SMALL_SIZE_LIMITS)
    with pytest.raises(AnalysisException):
        read_archive(spark, str(retry_dir))
    write_archive(reordered_df, str(retry_dir), **SMALL_SIZE_LIMITS)
    assert contents(baseline_dir) == contents(retry_dir)
    with pytest.raises(FileExistsError):
        write_archive(reordered_df, str(retry_dir))


def test_failed_task_leaves_only_a_temp_file(tmp_path):
    def yield_page_then_fail():
        yield {"page_id": 1, "url": None, "payload": b"x", "copy": 1, "original": None}
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(
            ShardWriter(f"file:{tmp_path}", "2024-01-01T00:00:00Z", 10_000).write(
                0, yield_page_then_fail()
            )
        )
    assert [path.suffix for path in tmp_path.iterdir()] == [".open"]


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data.replace(b"hello", b"jello"),
        lambda data: data.replace(b"WARC-Page-ID: 1", b"WARC-Page-ID: 2"),
        lambda data: data[:-9],
        lambda data: data[: data.rfind(b"WARC/")],
    ],
)
def test_read_raises_on_corrupt_archive(spark, tmp_path, damage):
    [entry] = write_archive(
        table(spark, PAGE_SCHEMA, [(1, "a", "hello")]), str(tmp_path)
    )
    # Deliberately corrupt the file.
    path = tmp_path / entry["file_name"]
    path.write_bytes(gzip.compress(damage(gzip.decompress(path.read_bytes()))))
    with pytest.raises(PythonException, match="CorruptArchive"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(table(spark, PAGE_SCHEMA, []), str(tmp_path)) == []
    assert read_archive(spark, str(tmp_path)).count() == 0


def test_skewed_page_id_is_split_across_shards_with_one_payload_sort(spark):
    pages = table(
        spark, PAGE_SCHEMA, [(None, url, html) for _, url, html in generate_pages()]
    )
    sharded_df = layout.partition_into_shards(
        pages, SMALL_SIZE_LIMITS["shard_bytes"], 0
    )
    assert get_physical_plan(sharded_df).count("Sort [shard") == 1
    assert (
        max(row["count"] for row in sharded_df.groupBy("shard").count().collect()) < 100
    )


@pytest.mark.parametrize(("min_revisit_bytes", "responses"), [(0, 1), (100, 1_001)])
def test_heavily_duplicated_row_is_distributed_across_shards(
    spark, tmp_path, monkeypatch, hot_keys, min_revisit_bytes, responses
):
    monkeypatch.setattr(layout, "COPIES_PER_RUN", 2)
    pages = table(
        spark, PAGE_SCHEMA, generate_pages() + [(None, None, "again")] * 1_001
    )
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    write_archive(
        pages, str(first_dir), min_revisit_bytes=min_revisit_bytes, **SMALL_SIZE_LIMITS
    )
    write_archive(
        pages.repartition(5),
        str(second_dir),
        min_revisit_bytes=min_revisit_bytes,
        **SMALL_SIZE_LIMITS,
    )
    assert contents(first_dir) == contents(second_dir)

    records = read_archive(spark, str(first_dir)).collect()
    assert len({record.record_id for record in records}) == len(records) == 1_301
    duplicates = [record for record in records if record.page_id is None]
    assert [
        record.payload for record in duplicates if record.record_type == "response"
    ] == [b"again"] * responses
    assert max(Counter(record.file_name[:12] for record in duplicates).values()) < 200
