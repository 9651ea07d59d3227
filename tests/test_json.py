import random

import pytest
from pyspark.sql.functions import col, concat, length, lit, regexp_replace, repeat

from clickloom.functions import unbounded_json
from clickloom.functions.strict_json import is_json, describe_syntax_error
from clickloom.plans.export.ingest import parse_export_lines
from clickloom.registry import named_queries
from clickloom.sources.inputs import read_table
from clickloom.streaming.notifications import with_resource_name
from tests.awkward import BROKEN_JSON, VALID_JSON
from tests.brute_force import NOT_JSON, parse_json
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.rows import event, march_utc, make_df, write_source

# Synthetic values that exceed Spark's parser limits, each followed by a deliberately malformed variant.
OVERSIZED_JSON = [
    *("[" * 5_000 + "]" * 5_000, "[" * 5_000 + "]" * 4_999),
    *('{"a":' * 5_000 + "1" + "}" * 5_000, '{"a":' * 5_000 + "1," + "}" * 5_000),
    *("9" * 5_000, "0" + "9" * 5_000),
    *('{"' + "k" * 100_000 + '": 1}', '{"' + "k" * 100_000 + '\n": 1}'),
]


def test_is_json_requires_exactly_one_valid_value(spark):
    texts_df = make_df(
        spark,
        "text string",
        [(text,) for text in [*VALID_JSON, *BROKEN_JSON, "", None]],
    )
    assert_rows_equal(
        texts_df.where(is_json(col("text"))), [(text,) for text in VALID_JSON]
    )


def test_fuzzed_json_validation_matches_python_parser(spark):
    # Fuzz valid JSON strings with random insertions, replacements and deletions.
    rng = random.Random(11)
    tokens = [
        *'{}[]",:\\/-+.0123456789eEu \t\n\r\f\x00\x7f\xa0\ufeffé',
        "",
        "",
        "true",
        "\\u00",
        "\\ud800",
    ]
    texts = set()
    for _ in range(60_000):
        text = rng.choice([*VALID_JSON, '[0.5, -1E+2, true, {"k": null}]'])
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset] + rng.choice(tokens) + text[offset + rng.randint(0, 1) :]
            )
        texts.add(text)
    texts_df = make_df(spark, "text string", [(text,) for text in texts])
    accepted_df = texts_df.where(is_json(col("text")))
    valid_texts = {text for text in texts if parse_json(text) is not NOT_JSON}
    assert (
        {text for (text,) in to_sorted_tuples(accepted_df)}
        == valid_texts
        == set(filter(unbounded_json.parse, texts))
    )


def test_describes_common_syntax_errors(spark):
    # Synthetic, deliberately malformed JSON.
    cases = [
        ('{"it\'s": "//", "a": 1,}', "trailing comma"),
        ("{'a': 1}", "single quotes"),
        ('{"a": "x\ny"}', "raw line break or control character in a string"),
        ('{"a": "x\\y"}', "invalid escape in a string"),
        ('{"a": 01}', "number with a leading zero"),
        ('{"a": 1};', "missing comma, or text after the value"),
        ('{"a": "x', "unterminated string"),
        ('{"a": [1]', "text ends before its brackets are closed"),
    ]
    texts_df = make_df(spark, "text string", [case[:1] for case in cases])
    assert_rows_equal(
        texts_df.withColumn("problem", describe_syntax_error(col("text"))), cases
    )


@pytest.fixture(scope="module")
def oversized_source(spark, tmp_path_factory) -> str:
    line = '"event_name": "é", "event_date": "20240301", "event_timestamp": "5", "event_params": [%s, null]'
    line %= '{"key": "ga_session_id", "value": {"int_value": 7}}'
    payload = '"protoPayload": {"resourceName": "d/tables/events_20240301"}'
    tables = {
        "page_snapshots": [],
        "export_lines": [],
        "log_messages": [],
        "export_events": [event("a", march_utc(1))],
    }
    for i, value in enumerate(OVERSIZED_JSON):
        html = f'<script type="application/ld+json">{value}</script>'
        timestamp = march_utc(1, i)
        tables["page_snapshots"] += [
            {"snapshot_id": i, "captured_at": timestamp, "url": "/", "html": html}
        ]
        tables["export_lines"] += [
            {"line_id": i, "file_name": "f", "line_text": f'{{"x": {value}, {line}}}'}
        ]
        tables["log_messages"] += [
            {
                "message_id": i,
                "published_at": timestamp,
                "body": f'{{"x": {value}, {payload}}}',
            }
        ]
    return write_source(tmp_path_factory.mktemp("oversized"), **tables)


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("jsonld_errors", ["snapshot_id"], [(1,), (3,), (5,), (7,)]),
        (
            "jsonld_breakage_periods",
            ["broken_from"],
            [(march_utc(1, hour),) for hour in (1, 3, 5, 7)],
        ),
        (
            "export_json_ingest",
            [
                "line_id % 2",
                "status",
                "event_name",
                "event_timestamp",
                "ga_session_id",
                "param_count",
            ],
            [(0, "ok", "é", 5, 7, 2), (1, "malformed", None, None, None, None)] * 4,
        ),
        (
            "resource_notifications",
            ["message_id % 2", "right(request_url, 8)"],
            [(0, "20240301"), (1, None)] * 4,
        ),
        (
            "notified_shard_reload",
            ["notifications", "last_notified_at", "event_count"],
            [(4, march_utc(1, 6), 1)],
        ),
    ],
)
def test_json_size_and_nesting_depth_do_not_affect_results(
    spark, oversized_source, name, columns, expected
):
    assert_rows_equal(
        named_queries()[name](spark, oversized_source).selectExpr(*columns), expected
    )


def test_extracts_string_exceeding_spark_parser_limit(spark):
    body = concat(
        lit('{"protoPayload": {"resourceName": "'),
        repeat(col("id"), 21_000_000),
        lit('"}}'),
    )
    result_df = with_resource_name(spark.range(1).select(body.alias("body")))
    assert_rows_equal(result_df.select(length("resource_name")), [(21_000_000,)])


def test_spark_and_fallback_parsers_return_same_events(spark, source):
    lines_df = read_table(spark, source, "export_lines")
    # A duplicate key makes Spark's parser reject the line, which forces the fallback parser.
    duplicate_key_df = lines_df.withColumn(
        "line_text", regexp_replace("line_text", r'^\{"', '{"x": 1, "x": 2, "')
    )
    assert_rows_equal(
        parse_export_lines(duplicate_key_df).drop("line_text"),
        parse_export_lines(lines_df).drop("line_text"),
    )
