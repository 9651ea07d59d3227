"""Scan texts for licence statements in a single projection of DataFrame functions.

The rules are embedded as literal data, so the query plan does not grow with the number of rules. Each text's words
are intersected with the rule keywords, and a rule's regular expression runs only if its keyword is present.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    concat,
    exists,
    flatten,
    greatest,
    lit,
    regexp,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from clickloom.llm.columns import (
    ascii_lower,
    nested_literal,
    let,
    or_empty,
    with_struct_fields,
)
from clickloom.llm.licenses.rules import Rule, default_rules
from clickloom.llm.tables import read_documents

# Matches of these patterns are always reported, even when suppressed.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = "array<struct<rule int, label string, keyword string, regex string, priority int, confidence double>>"


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Scan `text` and add the `n_words`, `detections`, `licenses` and `score` columns.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased; a null text has no words. Each
    detection holds `first_word` and `last_word` (zero-based), `rule` (an index into `rules`), that rule's `label`,
    `priority` and `confidence`, and a `suppressed` flag. A detection is suppressed by an overlapping one of higher
    priority or an enclosing one of equal priority. If both span and priority are equal, the earlier rule wins.

    `licenses` holds the sorted, distinct labels of unsuppressed detections. `score` is their highest confidence,
    or 0 if there are none.
    """
    rules = default_rules() if rules is None else rules

    def scan_words(words: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            _detect_licenses(words, rules).alias("detections"),
        )

    words = regexp_extract_all(ascii_lower(or_empty("text")), lit(_WORD), 0)
    active_detections = F.filter(
        "detections", lambda match: ~match["suppressed"] & match["label"].isNotNull()
    )
    return with_struct_fields(documents, let(words, scan_words)).withColumns(
        {
            "licenses": sort_array(array_distinct(active_detections["label"])),
            "score": coalesce(array_max(active_detections["confidence"]), lit(0.0)),
        }
    )


def _detect_licenses(words: Column, rules: Sequence[Rule]) -> Column:
    rule_rows = [
        vars(rule) | {"rule": index, "regex": f" ({rule.pattern})(?= )"}
        for index, rule in enumerate(rules)
    ]
    keywords = nested_literal(sorted({rule.keyword for rule in rules}), "array<string>")

    def apply_rules(keyword_hits: Column, padded_text: Column) -> Column:
        def rule_matches(rule: Column) -> Column:
            return array_contains(keyword_hits, rule["keyword"]) & regexp(
                padded_text, rule["regex"]
            )

        def build_detections(matched_rules: Column) -> Column:
            matches = sort_array(
                flatten(
                    transform(
                        matched_rules,
                        lambda rule: _find_rule_matches(padded_text, rule),
                    )
                )
            )
            return let(
                matches, lambda matches: _with_suppression(matches, size(matched_rules))
            )

        return let(
            F.filter(nested_literal(rule_rows, _RULES_SCHEMA), rule_matches),
            build_detections,
        )

    def scan_if_any_keyword(keyword_hits: Column) -> Column:
        padded_text = concat(lit(" "), array_join(words, " "), lit(" "))
        return when(
            size(keyword_hits) > 0,
            let(padded_text, lambda text: apply_rules(keyword_hits, text)),
        ).otherwise(array())

    return let(array_intersect(words, keywords), scan_if_any_keyword)


def _find_rule_matches(padded_text: Column, rule: Column) -> Column:
    """Return a detection for every match of `rule`.

    Matches are wrapped in angle brackets, which cannot occur in a word, and located by the marked words' indices.
    """

    def locate_matches(marked_words: Column) -> Column:
        def find_indices(is_marked: Callable[[Column], Column]) -> Column:
            return array_compact(
                transform(
                    marked_words, lambda word, index: when(is_marked(word), index)
                )
            )

        def build_detection(first_word: Column, last_word: Column) -> Column:
            rule_fields = [
                rule[name].alias(name)
                for name in ("rule", "label", "priority", "confidence")
            ]
            return struct(
                first_word.alias("first_word"),
                last_word.alias("last_word"),
                *rule_fields,
            )

        return zip_with(
            find_indices(lambda word: word.startswith("<")),
            find_indices(lambda word: word.endswith(">")),
            build_detection,
        )

    return let(
        split(trim(regexp_replace(padded_text, rule["regex"], lit(" <$1>"))), " "),
        locate_matches,
    )


def _with_suppression(detections: Column, rule_count: Column) -> Column:
    """Add a `suppressed` flag to each of the sorted `detections`.

    Each rule starts at most one match per word, so overlapping detections are at most `rule_count` times the longest
    match length apart in the array. Comparing only within that window keeps the cost linear, even for a text that
    consists entirely of licence statements.
    """

    def flag_detections(window_radius: Column) -> Column:
        def add_flag(detection: Column, index: Column) -> Column:
            candidates = F.slice(
                detections,
                greatest(index - window_radius, lit(0)) + 1,
                2 * window_radius + 1,
            )
            return detection.withField(
                "suppressed",
                exists(candidates, lambda other: _suppresses(other, detection)),
            )

        return transform(detections, add_flag)

    return let(
        rule_count * array_max(transform(detections, _detection_length)),
        flag_detections,
    )


def _detection_length(detection: Column) -> Column:
    return detection["last_word"] - detection["first_word"] + 1


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other["first_word"] <= detection["last_word"]) & (
        detection["first_word"] <= other["last_word"]
    )
    contains = (other["first_word"] <= detection["first_word"]) & (
        detection["last_word"] <= other["last_word"]
    )
    wins_tie = (_detection_length(other) > _detection_length(detection)) | (
        other["rule"] < detection["rule"]
    )
    has_higher_priority = other["priority"] > detection["priority"]
    return (overlaps & has_higher_priority) | (
        contains & (other["priority"] == detection["priority"]) & wins_tie
    )


def query_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licences, with the count and position range of its `BASE_PHRASES` matches."""
    base_rule_indices = [
        index
        for index, rule in enumerate(default_rules())
        if rule.pattern in BASE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda match: match["rule"].isin(base_rule_indices)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).cast("bigint").alias("first_word"),
        array_max(base_detections["first_word"]).cast("bigint").alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(concat(base_detections["label"], "licenses")).alias("labels"),
        "score",
    )
