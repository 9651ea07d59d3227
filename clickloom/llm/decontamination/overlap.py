"""Measure the overlap between training documents and a benchmark, and drop contaminated documents.

Documents are searched within their partitions: each task builds suffix arrays over shards of its own texts and
queries them with every suffix of every item. The benchmark is sized and broadcast in bounded blocks. The usual
single-block case needs no shuffle; each additional block costs one more scan, from which only matches are stored.
"""

import math

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from clickloom.llm.batches import map_batches
from clickloom.llm.broadcast import broadcast
from clickloom.llm.columns import (
    let,
    or_empty,
    pack_documents,
    unpack_documents,
    unique_column_name,
    with_struct_fields,
)
from clickloom.llm.decontamination.shard import ItemBlock, search_shard
from clickloom.llm.tables import read_documents, read_table
from clickloom.operators.joins import HotKeys, skew_join, union_all
from clickloom.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 8 << 20
BLOCK_BYTES = 16 << 20
_ITEM_OVERHEAD_BYTES = 16


def find_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add `n_words` and `matches`, the maximal exact matches between `text` and each `benchmark` item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased; null text has no words. A match
    must span at least `window_words` words, or all of a shorter item. Each match has `first_word` (its zero-based
    offset in the document), `n_words`, `item_id` and `item_word` (the offset of one occurrence in the item). Matches
    are sorted and deduplicated, so duplicate items have no effect.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", "text").where(col("text") != "").distinct()
    block_count = _block_count(items)
    match_type = f"struct<first_word bigint, n_words bigint, item_id {items.dtypes[0][1]}, item_word bigint>"

    def broadcast_block(block_id: int) -> Broadcast:
        table = items.where(_block_id(block_count) == block_id).toArrow()
        block = ItemBlock.of(
            table["item_id"].combine_chunks(),
            table["text"].combine_chunks(),
            window_words,
        )
        return broadcast(documents.sparkSession, block)

    def match_block(block: Broadcast) -> DataFrame:
        def search_batch(texts: pa.Array) -> pa.Array:
            return search_shard(texts, block.value)

        schema = f"n_words bigint, matches array<{match_type}>"
        return with_struct_fields(
            documents, map_batches("text", search_batch, schema, SHARD_BYTES)
        )

    digest_col = unique_column_name(documents, "digest")
    prior_matches_col = unique_column_name(documents, "earlier")
    text_digest = sha2(or_empty("text"), 256)
    block_matches = []
    for block_id in range(1, block_count):
        block = broadcast_block(block_id)
        matched_docs = match_block(block).where(size("matches") > 0)
        block_matches.append(
            materialize(
                matched_docs.select(
                    text_digest.alias(digest_col), "matches"
                ).dropDuplicates([digest_col])
            )
        )
        block.destroy()

    result = match_block(broadcast_block(0))
    matches = col("matches")
    if block_matches:
        matches_by_digest = (
            union_all(block_matches)
            .groupBy(digest_col)
            .agg(flatten(collect_list("matches")).alias(prior_matches_col))
        )
        hot_keys = HotKeys.find(
            documents.select(text_digest.alias(digest_col)), [digest_col]
        )
        result = skew_join(
            result.withColumn(digest_col, text_digest),
            matches_by_digest,
            [digest_col],
            "left",
            hot_keys,
        )
        matches = coalesce(concat(matches, prior_matches_col), matches)
    return result.withColumn("matches", _sorted_distinct(matches)).drop(
        digest_col, prior_matches_col
    )


def _block_id(block_count: int) -> Column:
    return pmod(xxhash64("item_id", "text"), block_count)


def _block_count(items: DataFrame) -> int:
    """Return a block count that keeps each block within `BLOCK_BYTES`, excluding its largest item."""
    item_bytes = octet_length("text") + _ITEM_OVERHEAD_BYTES
    block_count = 1
    while True:
        block_sizes = items.groupBy(_block_id(block_count)).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= BLOCK_BYTES:
            return block_count
        block_count = math.ceil(block_count * max_size / BLOCK_BYTES)


def _sorted_distinct(values: Column) -> Column:
    """Sort an array and drop adjacent duplicates, since `array_distinct` is quadratic on structs."""

    def deduplicate(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values, lambda value, i: ~value.eqNullSafe(get(sorted_values, i - 1))
        )

    return let(sort_array(values), deduplicate)


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each matched item's document count (`n_documents`) and the location of its longest match.

    Ties are broken by the smallest document ID, then the earliest position in that document.
    """
    with_matches = find_matches(
        documents.select("doc_id", "text"), benchmark, window_words
    )
    sort_key = struct(
        -col("n_words"),
        isnull("doc_id"),
        "doc_id",
        "first_word",
        "item_word",
        "n_words",
    )
    return (
        with_matches.select("doc_id", inline("matches"))
        .groupBy("item_id")
        .agg(
            count_distinct("doc_id").alias("n_documents"), F.min(sort_key).alias("best")
        )
        .select(
            "item_id",
            "n_documents",
            "best.n_words",
            "best.doc_id",
            "best.first_word",
            "best.item_word",
        )
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Add the `find_matches` columns, plus `n_hit`, `item_ids` and `contaminated`.

    `n_hit` counts the words covered by any match. A document is contaminated if `n_hit` is positive and at least
    `contaminated_percent` of its word count. Items with a null ID count toward `n_hit` but are omitted from `item_ids`.
    """

    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["first_word"] + match["n_words"])
        covered_words = acc["words"] + end - greatest(acc["end"], match["first_word"])
        return struct(end.alias("end"), covered_words.alias("words"))

    initial_coverage = struct(
        lit(0).cast("bigint").alias("end"), lit(0).cast("bigint").alias("words")
    )
    scored = find_matches(documents, benchmark, window_words).withColumns(
        {
            "n_hit": aggregate("matches", initial_coverage, accumulate_coverage)[
                "words"
            ],
            "item_ids": sort_array(array_distinct(array_compact("matches.item_id"))),
        }
    )
    n_hit = col("n_hit")
    return scored.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= contaminated_percent * col("n_words")),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the documents flagged by `measure_contamination` and return the remaining rows unchanged."""
    scored = measure_contamination(
        pack_documents(documents), benchmark, window_words, contaminated_percent
    )
    return unpack_documents(scored.where(~col("contaminated")))


def query_benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: matched words, matched items and longest match length."""
    scored = measure_contamination(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return scored.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.n_words"), lit(0)).alias("longest_match"),
    )
