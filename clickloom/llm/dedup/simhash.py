"""Group documents whose SimHash fingerprints (Charikar, STOC 2002) are within a small Hamming distance.

Fingerprints are deduplicated before the search. The top levels of a vantage-point tree assign each fingerprint to
one shard, and those near a boundary are also replicated to neighboring shards (flagged `is_visitor`). Each task
indexes its shard in a local tree and streams the replicas through it as queries. The search is exact: the sample
used to build the top levels affects only shard balance.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lower,
    lpad,
    struct,
    xxhash64,
)

from clickloom.llm.batches import map_batches, concat_ranges
from clickloom.llm.broadcast import broadcast
from clickloom.llm.columns import unique_column_name
from clickloom.llm.dedup.groups import MEMBERS_SCHEMA, contract_edges, merge_components
from clickloom.llm.dedup.vantage import EMPTY_POINTS, VantageTree
from clickloom.llm.tables import read_documents
from clickloom.llm.words import NOT_SPACE, Words, hash_spans
from clickloom.operators.joins import HotKeys, skew_join
from clickloom.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Bounds on fingerprints per shard. Within them, shards are sized to use all cores.
MIN_SHARD_SIZE = 2_000
MAX_SHARD_SIZE = 500_000
MAX_SAMPLE_SIZE = 2_000_000
_SAMPLES_PER_SHARD = 64
_LEAF_SIZE = 256
_ROUTED_AT_ONCE = 250_000
_SHARDS_PER_BATCH = 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text` as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in over half the shingles' XXH64
    hashes, counting duplicates. Text shorter than a shingle forms one shingle; null or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_batches(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.split(pc.ascii_lower(texts), NOT_SPACE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.bounds[text_indices + 1]
    )
    hashes = hash_spans(
        words.spaced, words.starts[shingle_starts], words.starts[shingle_ends] - 1
    )

    majority_bits = np.empty((len(texts), 8, 8), bool)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority_bits[:, byte_index] = (
            2 * (histograms @ _BITS_OF_BYTE) > shingle_counts[:, None]
        )
    return pa.array(np.packbits(majority_bits).view(np.int64))


def cluster_fingerprints(
    points: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (`fingerprint`, `root`) for each of the distinct `points` with a neighbor within `max_distance` bits.

    Fingerprints in the same connected component share a root. `points` is scanned three times.
    """
    spark = points.sparkSession
    point_count = points.count()
    shard_tree = _build_shard_tree(
        points, point_count, spark.sparkContext.defaultParallelism
    )
    broadcast_tree = broadcast(spark, shard_tree)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_fingerprints(batches):
            leaves = broadcast_tree.value.route(chunk, EMPTY_POINTS, max_distance)
            while leaf_batch := list(islice(leaves, _SHARDS_PER_BATCH)):
                yield _build_shard_batch(*zip(*leaf_batch))

    def cluster_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_points, replicas = _read_shard_points(batches)
        yield contract_edges(
            VantageTree.grow(local_points, _LEAF_SIZE).near_pairs(
                local_points, _rebatch_fingerprints(replicas), max_distance
            )
        )

    routed = points.select("fingerprint").mapInArrow(
        route_to_shards, "shard int, fingerprint bigint, is_visitor boolean"
    )
    sharded = routed.repartitionById(
        shard_tree.leaf_count, "shard"
    ).sortWithinPartitions("is_visitor")
    return merge_components(
        sharded.mapInArrow(cluster_shard, MEMBERS_SCHEMA), point_count
    ).withColumnRenamed("node", "fingerprint")


def _build_shard_batch(
    shard_ids: tuple[int, ...], local_points: tuple, replicas: tuple
) -> pa.RecordBatch:
    sizes = [len(chunk) for chunk in local_points + replicas]
    return pa.record_batch(
        {
            "shard": np.repeat(np.array(shard_ids * 2, np.int32), sizes),
            "fingerprint": np.concatenate(local_points + replicas).view(np.int64),
            "is_visitor": np.arange(sum(sizes)) >= sum(map(len, local_points)),
        }
    )


def _read_shard_points(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, Iterator[pa.RecordBatch]]:
    """Load a shard's local points, which come first, and stream its replicas, which grow with the shard count."""
    local_points, first_replicas = [EMPTY_POINTS], []
    for batch in batches:
        local_points.append(
            _unsigned_fingerprints(batch.filter(pc.invert(batch["is_visitor"])))
        )
        if batch["is_visitor"].true_count:
            first_replicas.append(batch.filter(batch["is_visitor"]))
            break
    return np.concatenate(local_points), chain(first_replicas, batches)


def _build_shard_tree(
    points: DataFrame, point_count: int, parallelism: int
) -> VantageTree:
    shard_size = min(max(point_count / parallelism, MIN_SHARD_SIZE), MAX_SHARD_SIZE)
    shard_count = max(1, math.ceil(point_count / shard_size))
    sample_modulus = max(
        1,
        math.ceil(point_count / min(shard_count * _SAMPLES_PER_SHARD, MAX_SAMPLE_SIZE)),
    )
    sample = _unsigned_fingerprints(
        points.select("fingerprint")
        .where(xxhash64("fingerprint") % sample_modulus == 0)
        .toArrow()
    )
    return VantageTree.grow(sample, max(1, math.ceil(len(sample) / shard_count)))


def _unsigned_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _rebatch_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield fingerprints in batches large enough to amortize a full tree traversal."""
    buffer = EMPTY_POINTS
    for batch in batches:
        buffer = np.concatenate([buffer, _unsigned_fingerprints(batch)])
        if len(buffer) >= _ROUTED_AT_ONCE:
            yield buffer
            buffer = EMPTY_POINTS
    if len(buffer):
        yield buffer


def _document_key() -> Column:
    """Build a key that sorts by `doc_id` (nulls last), with a hash to distinguish texts that share an ID."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _build_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's key and fingerprint, each fingerprint's root, and each group's minimum key and size."""
    fingerprints = documents.select(
        _document_key().alias("identity"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("first"), count("*").alias("copies")
    )
    distinct_fingerprints = materialize(distinct_fingerprints)
    clustered = distinct_fingerprints.join(
        cluster_fingerprints(distinct_fingerprints, max_distance), "fingerprint", "left"
    )
    clustered = clustered.withColumn("root", coalesce("root", "fingerprint"))
    groups = clustered.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("group_size")
    )
    return fingerprints, clustered.select("fingerprint", "root"), materialize(groups)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `group_size` for every input row, including duplicates.

    Groups are connected components of fingerprints within `max_distance` bits. `component_id` is the group's smallest
    `doc_id`, and is null only if all its IDs are null. Texts with no words share the fingerprint 0.
    """
    fingerprints, clustered, groups = _build_duplicate_groups(
        documents, shingle_words, max_distance
    )
    row_count = fingerprints.count()
    group_lookup = skew_join(
        clustered, groups, ["root"], hot=HotKeys.find(clustered, ["root"], row_count)
    )
    return skew_join(
        fingerprints,
        group_lookup,
        ["fingerprint"],
        hot=HotKeys.find(fingerprints, ["fingerprint"], row_count),
    ).select(
        "identity.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`: the one with the smallest `doc_id` (nulls last).

    Ties between rows with the same ID and text are broken arbitrarily.
    """
    fingerprints, _, groups = _build_duplicate_groups(
        documents, shingle_words, max_distance
    )
    join_key = unique_column_name(documents, "identity")
    representatives = groups.select(col("first").alias(join_key))
    hot_keys = HotKeys.find(fingerprints, ["identity"])
    return (
        skew_join(
            documents.withColumn(join_key, _document_key()),
            representatives,
            [join_key],
            "semi",
            hot_keys,
        )
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def query_simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint, as 16 hexadecimal digits, and its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
