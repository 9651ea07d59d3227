import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.decontamination import overlap
from clickloom.llm.decontamination.overlap import (
    drop_contaminated,
    find_matches,
    measure_contamination,
)
from clickloom.llm.decontamination.shard import ItemBlock, search_shard
from clickloom.llm.decontamination.suffix_array import SuffixArray
from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    column,
    documents,
    plain_words,
    get_physical_plan,
    read_rows,
    sha256,
    table,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_TEXT = " ".join(f"q{i}" for i in range(20))


def reference_ngram_matches(
    texts: list[str], items: list[tuple[int, str]], ngram_size: int
) -> list[tuple[int, int, set]]:
    """Return each text's word count, matched word count and matched item IDs, using brute-force n-gram lookup."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    results, sizes = [], set(map(len, ngram_index))
    for words in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append((len(words), len(matched_positions), matched_ids))
    return results


def test_contamination_query_matches_ngram_reference(spark, corpus, texts):
    items = [(row["item_id"], row["text"]) for row in read_rows(corpus, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for doc_id, (n_words, n_hit, item_ids) in zip(
            texts, reference_ngram_matches(list(texts.values()), items, 13)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        overlap.query_benchmark_contamination(spark, corpus).drop("longest_match"),
        expected,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=80))
def test_suffix_array_sorts_suffixes_up_to_separator(token_ids):
    token_ids = [*token_ids, 0]
    order = SuffixArray.build(np.array(token_ids), depth=len(token_ids)).order
    suffixes = {
        start: token_ids[start : token_ids.index(0, start)]
        for start, token_id in enumerate(token_ids)
        if token_id
    }
    assert sorted(order) == list(suffixes)
    assert [suffixes[start] for start in order] == sorted(suffixes.values())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=25), min_size=1, max_size=4),
    st.lists(st.text("ab", max_size=10), max_size=4),
)
def test_search_shard_returns_exactly_the_maximal_matches(texts, items):
    block = ItemBlock.of(
        pa.array(range(len(items)), pa.int64()),
        pa.array(map(" ".join, items), pa.string()),
        3,
    )
    for text, result in zip(
        texts, search_shard(pa.array(map(" ".join, texts)), block).to_pylist()
    ):
        expected = {
            (start, end - start, item_id)
            for item_id, item in enumerate(items)
            for start in range(len(text))
            for end in range(start + max(1, min(3, len(item))), len(text) + 1)
            if text[start:end] in item and f"^{text}"[start : end + 1] not in item
            if f"{text}$"[start : end + 1] not in item
        }
        matches = [tuple(match.values()) for match in result["matches"]]
        assert sorted(match[:3] for match in matches) == sorted(expected)
        assert all(
            text[start : start + size] == items[item_id][item_start : item_start + size]
            for start, size, item_id, item_start in matches
        )


@pytest.mark.parametrize("block_bytes", [overlap.BLOCK_BYTES, 250])
def test_matches_are_independent_of_shard_and_block_count(
    spark, monkeypatch, hot_keys, block_bytes
):
    monkeypatch.setattr(overlap, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(overlap, "SHARD_BYTES", 500)
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(60))) for _ in range(60)] * 3
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randrange(3, 15))))
        for item_id in range(20)
    ]
    contamination_df = measure_contamination(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, items), window_words=5
    )
    expected = [
        (doc_id, n_words, n_hit, sorted(item_ids))
        for doc_id, (n_words, n_hit, item_ids) in enumerate(
            reference_ngram_matches(texts, items, 5)
        )
    ]
    assert_rows_equal(
        contamination_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_find_matches_returns_offsets_without_shuffle(spark):
    excerpt = ", ".join(BENCHMARK_TEXT.upper().split()[4:19])
    matches_df = find_matches(
        documents(spark, [f"It says: {excerpt}!", excerpt[:48]]),
        table(spark, BENCHMARK_SCHEMA, [(8, BENCHMARK_TEXT)] * 2),
    )
    assert column(matches_df, "matches") == [
        [{"first_word": 2, "n_words": 15, "item_id": 8, "item_word": 4}],
        [],
    ]
    assert "Exchange" not in get_physical_plan(matches_df)


def test_finds_longest_match_per_item_across_documents(spark):
    docs_df = documents(
        spark,
        [
            BENCHMARK_TEXT[:49],
            f"so {BENCHMARK_TEXT[3:]}",
            BENCHMARK_TEXT[3:],
            "unrelated",
        ],
    )
    longest_df = overlap.longest_matches(
        docs_df,
        table(spark, BENCHMARK_SCHEMA, [(8, BENCHMARK_TEXT), (9, "never quoted")]),
    )
    assert_rows_equal(longest_df, [(8, 3, 19, 1, 1, 1)])


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, [BENCHMARK_TEXT[:30], BENCHMARK_TEXT[30:]]).coalesce(1)
    assert column(
        measure_contamination(
            docs_df, table(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_TEXT)])
        ),
        "n_hit",
    ) == [0, 0]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (1, BENCHMARK_TEXT + " filler" * 380, "mine"),
        (2, BENCHMARK_TEXT + " filler" * 381, "mine"),
        (None, None, "mine"),
    ]
    docs_df = table(spark, "doc_id bigint, text string, contaminated string", rows)
    assert_rows_equal(
        drop_contaminated(
            docs_df, table(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_TEXT)])
        ),
        rows[1:],
    )


@pytest.mark.parametrize(
    ("items", "hit"),
    [([], 0), ([(1, None), (2, ""), (3, "?!")], 0), ([(None, "q3 q4")], 2)],
)
def test_handles_empty_items_and_null_ids(spark, items, hit):
    contamination_df = measure_contamination(
        documents(spark, [BENCHMARK_TEXT]), table(spark, BENCHMARK_SCHEMA, items)
    )
    assert_rows_equal(contamination_df.select("n_hit", "item_ids"), [(hit, [])])


def test_repeated_word_in_document_and_benchmark_is_not_quadratic(spark):
    contamination_df = measure_contamination(
        documents(spark, ["la " * 100_000]),
        table(spark, BENCHMARK_SCHEMA, [(1, "la " * 300)]),
    )
    assert column(contamination_df, "n_hit") == [100_000]
