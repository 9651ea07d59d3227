import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from clickloom.llm.dedup import groups, simhash
from clickloom.llm.dedup.simhash import drop_near_duplicates, near_duplicate_groups
from clickloom.llm.dedup.vantage import EMPTY_POINTS, VantageTree
from tests.comparing import assert_rows_equal
from tests.llm.samples import ascii_lower, documents, split_on_whitespace, table


def reference_fingerprint(text: str) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(hashes)] for bit_column in zip(*hashes)
        ),
        2,
    )


def reference_near_pairs(
    points: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    return list(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
            )
        )
    )


def reference_component_ids(
    ids: list[int], points: np.ndarray, max_distance: int
) -> list[int]:
    components = [{i} for i in range(len(ids))]
    for left, right in reference_near_pairs(points, max_distance):
        if components[left] is not components[right]:
            components[left] |= components[right]
            for i in components[right]:
                components[i] = components[left]
    return [min(ids[i] for i in component) for component in components]


def generate_clustered_points() -> np.ndarray:
    """Generate random points, a long chain of two-bit flips, a dense cluster, and pairs at Hamming distances 1-4."""
    rng = random.Random(3)

    def flip_random_bits(point: int, n_bits: int) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    points = [rng.getrandbits(64) for _ in range(800)] + [0, 2**64 - 1]
    points += [flip_random_bits(point, 1 + i % 4) for i, point in enumerate(points)]
    for _ in range(400):
        points.append(flip_random_bits(points[-1], 2))
    return np.unique(
        np.array(
            points
            + [flip_random_bits(points[0], rng.randrange(5)) for _ in range(900)],
            np.uint64,
        )
    )


def test_query_matches_all_pairs_reference(spark, corpus, texts):
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    roots = reference_component_ids(list(texts), np.array(fingerprints, np.uint64), 2)
    sizes = Counter(roots)
    assert len(sizes) < len(set(fingerprints)) < len(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", root, sizes[root])
        for doc_id, bits, root in zip(texts, fingerprints, roots)
    ]
    assert_rows_equal(simhash.query_simhash_groups(spark, corpus), expected)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    hashes_df = documents(spark, ["Three  little\nWORDS"]).select(
        simhash.fingerprint("text"), xxhash64(lit("three little words"))
    )
    assert len(set(hashes_df.first())) == 1


@pytest.mark.parametrize("reach", [0, 1, 2, 3])
def test_vantage_tree_finds_each_near_pair_exactly_once(reach):
    points = generate_clustered_points()
    pair_batches = VantageTree.grow(points, 16).near_pairs(points, [], reach)
    actual = sorted(
        sorted(pair) for left, right in pair_batches for pair in zip(left, right)
    )
    assert actual == [
        [points[i], points[j]] for i, j in reference_near_pairs(points, reach)
    ]


@pytest.mark.parametrize("resident_count", [0, 700, 750])
def test_shard_reads_probe_points_lazily(monkeypatch, resident_count):
    monkeypatch.setattr(simhash, "_ROUTED_AT_ONCE", 300)
    points = np.random.default_rng(2).permutation(generate_clustered_points())
    rows = pa.table(
        {
            "fingerprint": points.view(np.int64),
            "is_visitor": np.arange(len(points)) >= resident_count,
        }
    )
    consumed = []
    local_points, probes = simhash._read_shard_points(
        consumed.append(batch) or batch for batch in rows.to_batches(100)
    )
    assert (len(local_points), len(consumed)) == (
        resident_count,
        resident_count // 100 + 1,
    )

    pair_batches = VantageTree.grow(local_points, 16).near_pairs(
        local_points, simhash._rebatch_fingerprints(probes), 2
    )
    actual = sorted(
        sorted(pair) for left, right in pair_batches for pair in zip(left, right)
    )
    assert actual == sorted(
        sorted(points[list(pair)])
        for pair in reference_near_pairs(points, 2)
        if pair[0] < resident_count
    )


def test_vantage_tree_prunes_most_comparisons():
    points = np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64)
    leaves = VantageTree.grow(points, 64).route(points, EMPTY_POINTS, 2)
    assert (
        sum(len(local) * (len(local) + len(probes)) for _, local, probes in leaves)
        < 0.02 * len(points) ** 2
    )


def test_components_are_complete_across_shards_and_merge_passes(
    spark, monkeypatch, hot_keys
):
    monkeypatch.setattr(simhash, "MAX_SHARD_SIZE", 200)
    monkeypatch.setattr(simhash, "_SHARDS_PER_BATCH", 3)
    monkeypatch.setattr(groups, "LINKS_PER_TASK", 40)
    points = generate_clustered_points()
    signed_points = points.view(np.int64).tolist()
    roots = reference_component_ids(signed_points, points, 2)
    sizes = Counter(roots)
    clustered_df = simhash.cluster_fingerprints(
        table(spark, "fingerprint bigint", zip(signed_points))
    )
    assert_rows_equal(
        clustered_df,
        [(point, root) for point, root in zip(signed_points, roots) if sizes[root] > 1],
    )


EDGE_CASE_ROWS = [
    *[
        (7, "the same old words", "a"),
        (7, "the same old words", "a"),
        (9, "The SAME old  words", "b"),
    ],
    *[
        (None, "the same old words", "c"),
        (None, "nobody named this one", "d"),
        (None, "nobody named this one", "d"),
    ],
    *[
        (7, "another text under that id", "e"),
        (4, None, "f"),
        (3, " ", "g"),
        (5, "", "h"),
    ],
]


def test_grouping_handles_null_and_duplicate_ids(spark, hot_keys):
    groups_df = near_duplicate_groups(
        table(spark, "doc_id bigint, text string, root string", EDGE_CASE_ROWS)
    )
    expected = [
        (7, 7, 4),
        (7, 7, 4),
        (9, 7, 4),
        (None, 7, 4),
        (None, None, 2),
        (None, None, 2),
        (7, 7, 1),
    ]
    assert_rows_equal(
        groups_df.drop("fingerprint"), expected + [(4, 3, 3), (3, 3, 3), (5, 3, 3)]
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, hot_keys):
    docs = table(
        spark, "doc_id bigint, text string, _identity string", EDGE_CASE_ROWS * 2
    )
    assert_rows_equal(
        drop_near_duplicates(docs), [EDGE_CASE_ROWS[i] for i in (0, 4, 6, 8)]
    )
