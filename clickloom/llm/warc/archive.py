"""Write and read archives, each a folder of `.warc.gz` files plus a manifest that lists them.

The manifest is committed last with a single rename, and readers open only the files it lists. An interrupted run
leaves no readable archive, and a rerun produces the same bytes as an uninterrupted run.
"""

import json
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.batches import map_rows
from clickloom.llm.tables import read_table
from clickloom.llm.warc.layout import partition_into_shards
from clickloom.llm.warc.storage import (
    MANIFEST_SCHEMA,
    MANIFEST_NAME,
    ShardWriter,
    read_file,
)
from clickloom.scratch import shared_scratch_dir
from clickloom.sources import files

SHARD_BYTES = 1 << 30
MAX_FILE_BYTES = 256 << 20
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
RECORDS_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary, file_name string"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = EPOCH,
    min_revisit_bytes: int = 0,
    shard_bytes: int = SHARD_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> list[dict]:
    """Write one record per (`page_id`, `url`, `html`) row, ordered by id, and return the manifest entries.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id (then URL) becomes a
    response record, and the rest, including exact duplicates of that row, become revisit records. Null ids sort
    first, null `html` is an empty payload, and an empty URL reads back as null. Spaces and control characters in
    URLs are percent-encoded. Empty input produces an empty manifest.

    Each task writes about `shard_bytes` of records and rolls over to a new file before the compressed size would
    exceed `max_file_bytes`. Raises `FileExistsError` if the folder already contains an archive.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST_NAME}"):
        raise FileExistsError(f"{folder} already holds an archive")
    files.make_directory(spark, folder)
    writer = ShardWriter(
        folder,
        captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        max_file_bytes,
    )

    def write_shards(rows: Iterator[dict]) -> Iterator[dict]:
        for shard, shard_pages in groupby(rows, itemgetter("shard")):
            yield from writer.write(shard, shard_pages)

    manifest_df = map_rows(
        partition_into_shards(pages, shard_bytes, min_revisit_bytes),
        write_shards,
        MANIFEST_SCHEMA,
    )
    manifest = manifest_df.toArrow().sort_by("file_name").to_pylist()
    files.write_text(
        spark,
        f"{folder}/{MANIFEST_NAME}",
        "".join(f"{json.dumps(entry)}\n" for entry in manifest),
    )
    return manifest


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read one `RECORDS_SCHEMA` row per page. Files are streamed, one per task, and any corruption fails the read."""
    folder = files.qualify_path(spark, folder)
    manifest_df = (
        spark.read.schema(MANIFEST_SCHEMA)
        .option("mode", "FAILFAST")
        .json(f"{folder}/{MANIFEST_NAME}")
    )

    def read_files(entries: Iterator[dict]) -> Iterator[dict]:
        for entry in entries:
            yield from read_file(folder, entry)

    return map_rows(
        manifest_df.repartition(max(1, manifest_df.count())), read_files, RECORDS_SCHEMA
    )


def query_warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in a new shared scratch folder, then read back each record's metadata."""
    folder = f"{shared_scratch_dir(spark)}/warc-{uuid.uuid4().hex}"
    write_archive(read_table(spark, sf_dir, "pages"), folder)
    records = read_archive(spark, folder)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file_name",
    )
