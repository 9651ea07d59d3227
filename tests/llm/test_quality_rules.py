import textwrap
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm.batches import bounds_from_lengths
from clickloom.llm.quality.crf import ChainCrf
from clickloom.llm.quality.markdown import Structure
from clickloom.llm.quality.rules import (
    drop_low_quality,
    fit_line_model,
    evaluate_quality,
    query_quality_rules,
)
from tests.comparing import assert_rows_equal, to_records
from tests.llm.samples import column, documents, read_rows, split_on_whitespace, table

# Synthetic test data.
PROSE_LINES = [
    "The ferry left an hour late because a lorry had broken down on the ramp, and nobody on board seemed to mind.",
    "We sat on the upper deck with our coats buttoned and watched the lights of the town sink behind the breakwater.",
    "Towards midnight the wind dropped, and a steward came round with blankets for those who had no cabin.",
]
BOILERPLATE_LINES = [
    "Start | Routes | Prices | Timetable | Help",
    "SIGN UP NOW!!!",
    "© Ferry Lines",
]


def reference_statistics(text: str) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_statistics_match_reference(spark, corpus, texts):
    stats_df = query_quality_rules(spark, corpus).drop("kept", "content_share")
    assert_rows_equal(
        stats_df,
        [(doc_id, *reference_statistics(text)) for doc_id, text in texts.items()],
    )


def test_line_model_agrees_with_unseen_labels(spark, large_shop_source):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(large_shop_source, "labels")
    }
    results = to_records(query_quality_rules(spark, large_shop_source))
    assert not any(row["kept"] and row["base_failed"] for row in results)
    for label, min_recall in [(1, 0.995), (0, 0.9)]:
        predictions = [
            row["kept"]
            for row in results
            if labels.get(row["doc_id"]) == label and not row["base_failed"]
        ]
        assert np.mean(np.array(predictions) == label) >= min_recall


def test_labels_boilerplate_lines_and_rejects_low_content_share(spark):
    article = "\n".join(
        [BOILERPLATE_LINES[0], "", *PROSE_LINES, *BOILERPLATE_LINES[1:]]
    )
    listing = "\n".join(
        [
            PROSE_LINES[0],
            *(f"Port{row} | Pier{row} | Ship{row} | Fare{row}" for row in range(12)),
        ]
    )
    result_df = evaluate_quality(documents(spark, [article, listing]))
    assert_rows_equal(
        result_df.select("doc_id", "boilerplate_lines", "base_failed", "kept"),
        [(0, [0, 5, 6], False, True), (1, list(range(1, 13)), False, False)],
    )


def test_prose_is_content_regardless_of_punctuation_and_wrapping(spark):
    prose = " ".join(PROSE_LINES)
    variants = [
        prose[:-20],
        prose.lower().replace(".", "").replace(",", ""),
        textwrap.fill(prose, 40),
    ]
    assert column(evaluate_quality(documents(spark, variants)), "content_share") == [
        1,
        1,
        1,
    ]


def test_tables_and_code_are_content_only_in_markdown_blocks(spark):
    rows = [f"| Pier {row} | {row + 6}:15 | ${row + 20} |" for row in range(12)]
    code = ["if (fare[i] > 20 && !paid) { due += fare[i] * 1.2; }"]
    guide = [
        "## Fares",
        *PROSE_LINES,
        "| From | Leaves | Fare |",
        "| --- | --- | --: |",
        *rows,
        "```js",
        *code,
        "```",
    ]
    result_df = evaluate_quality(
        documents(
            spark,
            [
                "\n".join([*guide, BOILERPLATE_LINES[0]]),
                "\n".join([PROSE_LINES[0], *rows, *code]),
            ],
        )
    )
    assert_rows_equal(
        result_df.select("doc_id", "boilerplate_lines", "base_failed", "kept"),
        [(0, [len(guide)], False, True), (1, list(range(1, 14)), False, False)],
    )


def test_markdown_blocks_require_delimiters_in_same_document():
    texts = [
        [
            ("a", False),
            ("```py", True),
            ("# b", True),
            ("```", True),
            ("c", False),
            ("```", False),
            ("d", False),
        ],
        [],
        [("```", False), ("| e |", False)],
        [
            ("| f |", True),
            ("|:-:|", True),
            ("| g |", True),
            ("h", False),
            ("| i |", False),
        ],
    ]
    lines, expected = zip(*(line for text in texts for line in text))
    structure = Structure.of(
        pa.array(lines), bounds_from_lengths(list(map(len, texts)))
    )
    assert tuple(structure.in_block) == expected
    assert not structure.is_heading.any()


def test_drop_low_quality_leaves_retained_rows_unchanged(spark):
    rows = [
        (None, "\n".join(PROSE_LINES), "mine"),
        (None, "\n".join(PROSE_LINES), "mine"),
        (1, None, "mine"),
        (2, PROSE_LINES[0], None),
    ]
    assert_rows_equal(
        drop_low_quality(table(spark, "doc_id bigint, text string, kept string", rows)),
        rows[:2],
    )


def score_path(model: ChainCrf, features: np.ndarray, path: tuple[int, ...]) -> float:
    return features @ model.weights @ path + sum(
        model.transitions[transition] for transition in pairwise(path)
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force_search(seed):
    rng = np.random.default_rng(seed)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
    features = rng.normal(size=(13, 3))
    bounds = np.array([0, 7, 7, 8, 13])
    expected = []
    for start, end in pairwise(bounds):
        paths = product((0, 1), repeat=end - start)
        expected += max(
            paths, key=lambda path: score_path(model, features[start:end], path)
        )
    assert model.decode(features, bounds).tolist() == expected


def test_crf_fit_maximizes_penalized_log_likelihood():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(15, 2))
    labels = rng.integers(0, 2, 15)
    bounds = np.array([0, 6, 7, 7, 11, 15])

    def objective(parameters: np.ndarray) -> float:
        model = ChainCrf(parameters[:2], parameters[2:].reshape(2, 2))
        total = -parameters @ parameters / 2
        for start, end in pairwise(bounds):
            scores = [
                score_path(model, features[start:end], path)
                for path in product((0, 1), repeat=end - start)
            ]
            total += score_path(
                model, features[start:end], tuple(labels[start:end])
            ) - np.logaddexp.reduce(scores)
        return total

    fitted_model = ChainCrf.fit(features, labels, bounds, l2=1)
    optimum = np.concatenate([fitted_model.weights, fitted_model.transitions.ravel()])
    assert all(
        objective(optimum + step) < objective(optimum)
        for step in 0.001 * np.vstack([np.eye(6), -np.eye(6)])
    )


def test_custom_line_model_learns_from_adjacent_lines(spark):
    """The 'ok' line has the same label as its adjacent lines, so only transition weights can disambiguate it."""
    prose = "\n".join([PROSE_LINES[0], "ok", PROSE_LINES[1]])
    menu = "\n".join([BOILERPLATE_LINES[0], "ok", BOILERPLATE_LINES[1]])
    training_rows = [(prose, []), (menu, [0, 1, 2]), (None, None)] * 9
    training_df = table(
        spark, "text string, boilerplate_lines array<int>", training_rows
    )
    result_df = evaluate_quality(
        documents(spark, [prose, menu]), fit_line_model(training_df)
    )
    assert column(result_df, "boilerplate_lines") == [[], [0, 1, 2]]
