import random
import re
from re import _constants, _parser

from clickloom.llm.licenses.rules import default_rules, parse_rules
from clickloom.llm.licenses.scan import query_license_scan, scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.samples import column, documents, plain_words, get_physical_plan

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
PATTERNS = [re.compile(f" ({rule.pattern})(?= )") for rule in default_rules()]


def reference_detections(text: str) -> list[tuple]:
    """Return (first_word, last_word, rule, suppressed) tuples by running every rule and comparing all match pairs."""
    padded_text = f" {' '.join(plain_words(text))} "
    rules = default_rules()
    detections = [
        (
            padded_text.count(" ", 0, match.start()),
            padded_text.count(" ", 0, match.end()) - 1,
            rule_index,
        )
        for rule_index, pattern in enumerate(PATTERNS)
        for match in pattern.finditer(padded_text)
    ]

    def suppresses(other: tuple, span: tuple) -> bool:
        if rules[other[2]].priority != rules[span[2]].priority:
            return (
                rules[other[2]].priority > rules[span[2]].priority
                and other[0] <= span[1]
                and span[0] <= other[1]
            )
        return (
            other[2] < span[2]
            if other[:2] == span[:2]
            else other[0] <= span[0] and span[1] <= other[1]
        )

    return sorted(
        (*span, any(suppresses(other, span) for other in detections))
        for span in detections
    )


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate a random string that matches the regex pattern."""

    def render_nodes(nodes) -> str:
        return "".join(render_node(opcode, value) for opcode, value in nodes)

    def render_node(opcode, value) -> str:
        match opcode:
            case _constants.LITERAL:
                return chr(value)
            case _constants.NOT_LITERAL:
                return "z"
            case _constants.RANGE:
                return chr(rng.randint(*value))
            case _constants.IN:
                return render_node(*rng.choice(value))
            case _constants.BRANCH:
                return render_nodes(rng.choice(value[1]))
        min_repeats, max_repeats, nodes = value
        return "".join(
            render_nodes(nodes)
            for _ in range(rng.randint(min_repeats, min(max_repeats, 3)))
        )

    return render_nodes(_parser.parse(pattern))


def test_query_matches_reference_without_python_udfs(spark, corpus, texts):
    expected = []
    for doc_id, text in texts.items():
        words = plain_words(text)
        matches = [
            (i, label)
            for phrase, label in BASE_LICENSE_PHRASES.items()
            for i, word in enumerate(words)
            if phrase.startswith(word)
            and words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts, labels = [i for i, _ in matches], {label for _, label in matches}
        unsuppressed = [
            default_rules()[rule]
            for *_, rule, suppressed in reference_detections(text)
            if not suppressed
        ]
        joined_labels = [
            ",".join(sorted(names))
            for names in (labels, labels | {rule.label for rule in unsuppressed})
        ]
        start_range = min(starts, default=None), max(starts, default=None)
        score = max((rule.confidence for rule in unsuppressed), default=0.0)
        expected.append(
            (doc_id, len(words), len(matches), *start_range, *joined_labels, score)
        )
    scanned_df = query_license_scan(spark, corpus)
    assert not re.search("Python|Arrow|RDD|Join", get_physical_plan(scanned_df))
    assert {row[5] for row in expected} >= set(BASE_LICENSE_PHRASES.values())
    assert_rows_equal(scanned_df, expected)


def test_every_rule_match_contains_its_keyword():
    rng = random.Random(0)
    assert len(default_rules()) > 200
    for rule, pattern in zip(default_rules(), PATTERNS):
        assert pattern.groups == 1
        for example in {generate_matching_text(rule.pattern, rng) for _ in range(40)}:
            assert rule.keyword in plain_words(example) == example.split(" "), rule


def test_keyword_prefilter_and_windowed_suppression_match_reference(spark):
    rng = random.Random(1)
    examples = [generate_matching_text(rule.pattern, rng) for rule in default_rules()]
    texts = examples + [
        " ".join(rng.choices(rng.sample(examples, 3), k=25)) for _ in range(60)
    ]
    for text, detections in zip(
        texts, column(scan_licenses(documents(spark, texts)), "detections")
    ):
        spans = [
            (span["first_word"], span["last_word"], span["rule"], span["suppressed"])
            for span in detections
        ]
        assert spans == reference_detections(text) != []


def test_detects_expected_licenses_in_sample_notices(spark):
    # Synthetic license notices.
    expected = {
        "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "GNU Lesser General Public License, version 3": ["lgpl-3"],
        "Licensed under the GNU General Public License, version 3.": ["gpl-3"],
        "It is not licensed under the MIT License.": [],
        "// SPDX-License-Identifier: MIT-0\n// All rights reserved.": [
            "all-rights-reserved",
            "mit-0",
        ],
        "See https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
        "BLUE OA\N{KELVIN SIGN} MODEL LICENSE, TOUS DROITS RÉSERVÉS": [],
        "Er kam mit dem Zug; we admit licenses are dull. Accby nc": [],
    }
    assert column(scan_licenses(documents(spark, expected)), "licenses") == list(
        expected.values()
    )


def test_overlaps_resolve_by_priority_then_containment_then_rule_order(spark):
    rules = parse_rules(
        "[high 2 1]\ntop c c d\n\n# A remark.\n[low 1 0.5]\nfirst a a b\nsecond a a b\nlong a a b c\n"
    )
    scanned_df = scan_licenses(
        documents(spark, ["a b", "a b c", "a b c d", "a b x c d"]), rules
    )
    assert column(scanned_df, "licenses") == [
        ["first"],
        ["long"],
        ["top"],
        ["first", "top"],
    ]
    assert column(scan_licenses(documents(spark, ["a b"]), []), "score") == [0]


def test_text_with_many_matches_is_fully_scanned(spark, tmp_path):
    documents(spark, ["CC BY-NC-SA. " * 20_000]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = (0, 80_000, 20_000, 0, 79_996, "cc-by-nc", "cc-by-nc,cc-by-nc-sa", 0.6)
    assert_rows_equal(query_license_scan(spark, str(tmp_path)), [expected])
