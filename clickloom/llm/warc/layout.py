"""Partition and sort pages into archive order, and identify duplicate payloads.

Payloads are shuffled once. Deduplication runs on digests, and the result reaches each page through a reference row
(`note`) that sorts just before it. Pages sharing a payload are distributed by id, so a hot payload causes no skew.
Heavily duplicated rows are pre-aggregated and shuffled as one row per run of copies.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    get,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from clickloom.llm.columns import nested_literal, let, or_empty
from clickloom.operators.joins import HotKeys, skew_join
from clickloom.scratch import materialize

# Small archives are still split into this many shards, provided each holds at least `MIN_SHARD_BYTES`.
MIN_SHARDS = 48
MIN_SHARD_BYTES = 1 << 20
MAX_SAMPLE_SIZE = 1_000_000
COPIES_PER_RUN = 1_000
_SAMPLES_PER_SHARD = 64
_HEADER_BYTES = 512
# Each row represents `copies` identical pages; `earlier` is the number of copies in the preceding runs.
_PAGE_KEYS = ["page_id", "url", "digest", "earlier"]


def partition_into_shards(
    pages: DataFrame, shard_bytes: int, min_revisit_bytes: int
) -> DataFrame:
    """Return one sorted partition per `shard`, with the columns that `records.build_page_record` expects."""
    payload = or_empty("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        unhex(sha2(payload, 256)).alias("digest"),
        payload.alias("payload"),
        lit(0).cast("bigint").alias("earlier"),
        lit(1).cast("bigint").alias("copies"),
    )
    index = _build_page_index(pages)
    if hot_keys := HotKeys.find(index, _PAGE_KEYS):
        pages = _split_duplicates_into_runs(pages, hot_keys)
        index = _build_page_index(pages)
    page_count, total_bytes = index.agg(count("*"), F.sum(_record_bytes())).first()
    boundaries = _compute_range_boundaries(index, total_bytes or 1, shard_bytes)

    original_refs = _find_original_pages(
        index.where(col("size") >= min_revisit_bytes), page_count
    )
    combined_df = pages.unionByName(original_refs, allowMissingColumns=True).withColumn(
        "is_page", isnotnull("payload")
    )
    sharded_df = combined_df.withColumn("shard", _shard_id(boundaries)).repartitionById(
        len(boundaries) + 1, "shard"
    )

    running_window = (
        Window.partitionBy("shard", *_PAGE_KEYS)
        .orderBy("is_page")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    annotated_df = sharded_df.withColumns(
        {
            "note": first("note").over(running_window),
            "copy": count_if("is_page").over(running_window),
        }
    )
    # The window already produces this ordering, so Spark does not sort again.
    sorted_df = annotated_df.where("is_page").sortWithinPartitions("shard", *_PAGE_KEYS)
    exploded_df = sorted_df.withColumn(
        "copy", expr("explode(sequence(earlier + copy, earlier + copy + copies - 1))")
    )
    is_original = (col("note") == struct("page_id", "url")) & (col("copy") == 1)
    original = when(~is_original, col("note")).alias("original")
    return exploded_df.select("shard", "page_id", "url", "payload", "copy", original)


def _build_page_index(pages: DataFrame) -> DataFrame:
    return materialize(
        pages.select(
            *_PAGE_KEYS, "copies", octet_length("payload").cast("bigint").alias("size")
        )
    )


def _record_bytes() -> Column:
    return (col("size") + _HEADER_BYTES) * col("copies")


def _split_duplicates_into_runs(pages: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Collapse pages matching `hot_keys` to one row per `COPIES_PER_RUN` copies, so they can spread across shards."""
    is_hot = hot_keys.contain(_PAGE_KEYS)
    run_length = lit(COPIES_PER_RUN)
    counts_df = materialize(
        pages.where(is_hot).groupBy("page_id", "url", "digest", "payload").count()
    )
    runs = counts_df.withColumn(
        "earlier", explode(sequence(lit(0), col("count") - 1, run_length))
    )
    runs = runs.withColumn(
        "copies", least(col("count") - col("earlier"), run_length)
    ).drop("count")
    return pages.where(~is_hot).unionByName(runs)


def _find_original_pages(index: DataFrame, page_count: int) -> DataFrame:
    """Return the pages with a duplicated payload, with `note` referencing the original page that stores it."""
    original = F.max(struct("page_id", "url")).alias("note")
    payloads = index.groupBy("digest").agg(original, F.sum("copies").alias("pages"))
    duplicate_payloads = materialize(payloads.where(col("pages") > 1).drop("pages"))
    hot_keys = HotKeys.find(index, ["digest"], page_count)
    return skew_join(
        index.select(*_PAGE_KEYS).distinct(),
        duplicate_payloads,
        ["digest"],
        hot=hot_keys,
    )


def _range_key() -> Column:
    """Return the range partition key: the id (nulls first) and a hash tiebreaker that lets one id span ranges."""
    return struct(
        col("page_id").alias("id"), xxhash64("url", "digest", "earlier").alias("tie")
    )


def _compute_range_boundaries(
    index: DataFrame, total_bytes: int, shard_bytes: int
) -> list[dict]:
    """Compute boundary keys that split the pages into ranges of roughly equal byte size.

    Spark's built-in range partitioning samples randomly. This uses hash-based sampling weighted by page size, so
    the same input produces the same ranges on any cluster.
    """
    shard_count = max(
        math.ceil(total_bytes / shard_bytes),
        min(MIN_SHARDS, total_bytes // MIN_SHARD_BYTES),
    )
    bytes_per_sample = math.ceil(
        total_bytes / min(shard_count * _SAMPLES_PER_SHARD, MAX_SAMPLE_SIZE)
    )
    sample_df = index.where(
        pmod(xxhash64(*_PAGE_KEYS), bytes_per_sample) < _record_bytes()
    )
    keys = sample_df.agg(sort_array(collect_set(_range_key()))).toArrow()[0][0].values
    boundary_indices = sorted(
        {shard * len(keys) // shard_count for shard in range(shard_count)} - {0}
    )
    return [keys[i].as_py() for i in boundary_indices]


def _shard_id(boundaries: list[dict]) -> Column:
    """Return the shard id: the number of boundaries at or below the row's key, found by binary search."""
    boundary_array = nested_literal(boundaries, "array<struct<id bigint, tie bigint>>")
    strides = nested_literal(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def binary_search(key: Column) -> Column:
        def advance(position: Column, stride: Column) -> Column:
            return when(
                get(boundary_array, position + stride - 1) <= key, position + stride
            ).otherwise(position)

        return aggregate(strides, lit(0), advance)

    return let(_range_key(), binary_search)
