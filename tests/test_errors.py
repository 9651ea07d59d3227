import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from clickloom.plans.errors.capture import normalize_browser_errors
from clickloom.plans.errors.jsonld import jsonld_errors
from clickloom.plans.errors.reports import detect_error_spikes, find_frequent_errors
from clickloom.plans.errors.table import merge_errors, merge_errors_once, website_errors
from clickloom.plans.errors.templates import error_message_templates
from tests.comparing import assert_rows_equal, to_records, to_sorted_tuples
from tests.rows import event, make_export_df, make_input_df, march_utc
from tests.stopping import list_data_files, export_with_unreadable_shard, stop_after


def exception(day: int, message: str | int | None = "boom", **fields) -> dict:
    return event(
        "exception",
        march_utc(day, 10),
        error_message=message,
        page_location="/",
        **fields,
    )


def count_rows_per_day(table) -> dict[int, int]:
    return Counter(row["event_timestamp"].day for row in to_records(table.read()))


def test_numeric_messages_are_null_unless_keep_numbers_is_set(spark):
    events_df = make_export_df(spark, exception(1, 503, page_type=404))
    assert_rows_equal(
        website_errors(events_df).select("error_message", "page_type"), [(None, "404")]
    )
    assert_rows_equal(
        website_errors(events_df, keep_numbers=True).select("error_message"), [("503",)]
    )


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (merge_errors, {2: 1, 3: 2, 4: 2, 5: 1, 6: 2}),
        (merge_errors_once, {2: 1, 3: 1, 4: 1, 5: 1, 6: 1}),
    ],
)
def test_merge_reads_from_watermark_through_yesterday_and_is_insert_only(
    spark, target, merge, expected
):
    initial_events = [exception(2), exception(3), exception(4, None), exception(5)]
    initial_files = list_data_files(
        merge(make_export_df(spark, *initial_events), target, march_utc(5, 22))
    )
    updated_df = export_with_unreadable_shard(
        target, [*initial_events, exception(6), exception(6), exception(7)], "20240302"
    )
    table = merge(updated_df, target, march_utc(7, 22))
    assert count_rows_per_day(table) == expected
    assert initial_files <= list_data_files(table)


def test_merge_that_wrote_only_latest_partition_restarts_from_previous_watermark(
    spark, target
):
    merge_errors_once(make_export_df(spark, exception(1)), target, march_utc(2))
    events_df = make_export_df(spark, exception(1), exception(2), exception(9))
    with stop_after("append", losing="event_day=2024-03-02"):
        merge_errors_once(events_df, target, march_utc(10))
    assert count_rows_per_day(merge_errors_once(events_df, target, march_utc(10))) == {
        1: 1,
        2: 1,
        9: 1,
    }


@pytest.mark.parametrize("stop", ["_write", "_publish"])
def test_interrupted_initial_merge_adds_no_duplicates_on_retry(spark, target, stop):
    events_df = make_export_df(
        spark, exception(1), exception(1), exception(7, None), exception(9)
    )
    with stop_after(stop):
        merge_errors(events_df, target, march_utc(10))
    assert count_rows_per_day(merge_errors(events_df, target, march_utc(10))) == {
        1: 2,
        7: 1,
        9: 1,
    }


def test_interrupted_incremental_merge_inserts_only_missing_rows_on_retry(
    spark, target
):
    merge_errors(
        make_export_df(spark, exception(1), exception(3)), target, march_utc(4)
    )
    events_df = make_export_df(
        spark,
        exception(1),
        exception(3),
        *[exception(4, None), exception(5), exception(6)] * 2,
    )
    with stop_after("append", losing="event_day=2024-03-05"):
        merge_errors(events_df, target, march_utc(8))
    for _ in range(2):
        assert count_rows_per_day(merge_errors(events_df, target, march_utc(8))) == {
            1: 2,
            3: 1,
            4: 2,
            5: 2,
            6: 2,
        }


def test_browser_errors_are_classified_and_described(spark):
    details = {"filename": "f.js", "lineno": 3, "colno": 9, "message": "m"}
    cases = [
        ({"node_name": "IMG", "src": "", "href": "u"}, "IMG", "Load IMG tag error u"),
        (
            {"message_text": "boom", "error_event": details},
            "Message",
            "Javascript: boom",
        ),
        ({"original_event": details}, "Unknown", "Javascript: Unknown"),
        ({"error_event": details}, "Event", "Javascript: f.js: L3 C9: m"),
        ({"error_event": details | {"lineno": 0}}, "Event", "Javascript: f.js: m"),
        (
            {"error_event": {"colno": 1}, "original_event": details},
            "Intercepted Event",
            "Javascript: f.js: L3 C1: m",
        ),
        (
            {"error_event": {"lineno": 0, "message": "é"}},
            "Object",
            'Javascript: {"lineno":0,"message":"é"}',
        ),
    ]
    errors_df = make_input_df(
        spark,
        "browser_errors",
        [case[0] | {"error_id": i} for i, case in enumerate(cases)],
    )
    normalized_df = normalize_browser_errors(errors_df).select(
        "error_id", "error_object_type", "description"
    )
    assert_rows_equal(normalized_df, [(i, *case[1:]) for i, case in enumerate(cases)])


def test_finds_jsonld_block_at_end_of_large_page(spark):
    # Synthetic markup: a long valid block, many tags and unmatched quotes, then a truncated block.
    valid_block = (
        '<script type="application/ld+json">["' + '<\\"' * 200_000 + '"]</script>'
    )
    html = (
        valid_block
        + "<p class=a>it's < 1</p>" * 100_000
        + '<script type=application/ld+json>["'
        + "x" * 500_000
    )
    snapshots_df = make_input_df(
        spark, "page_snapshots", [{"snapshot_id": 1, "url": "/", "html": html}]
    )
    assert_rows_equal(
        jsonld_errors(snapshots_df).select("block_no", "error_message"),
        [(2, "SyntaxError: unterminated string")],
    )


def test_spike_must_exceed_baseline_and_have_at_least_ten_errors(spark):
    counts_by_type = {
        "flat": [10] * 8,
        "jump": [10] * 7 + [11],
        "small": [1] * 7 + [9],
        "new": [0] * 7 + [10],
    }
    events = [
        exception(day, error_type=error_type)
        for error_type, daily_counts in counts_by_type.items()
        for day, count in enumerate(daily_counts, 1)
        for _ in range(count)
    ]
    spikes_df = detect_error_spikes(make_export_df(spark, *events)).where("is_spike")
    assert_rows_equal(
        spikes_df.select("error_type", "errors", "baseline_mean"),
        [("jump", 11, 10.0), ("new", 10, 0.0)],
    )


def test_finds_frequent_errors_when_cardinality_exceeds_sketch_capacity(spark):
    total = 2_000_000
    frequencies = {"common": 0.3, "just above": 0.0101, "rare": 0.0049}
    quantile = (col("id") * 7919 % 10_000) / 10_000
    message = (
        when(quantile < 0.3, "common")
        .when(quantile < 0.3101, "just above")
        .when(quantile < 0.315, "rare")
    )
    value_sql = "named_struct('string_value', text, 'int_value', bigint(NULL))"
    events_df = spark.range(total).withColumn(
        "text", message.otherwise(col("id").cast("string"))
    )
    events_df = events_df.selectExpr(
        "'exception' AS event_name",
        f"array(named_struct('key', 'error_message', 'value', {value_sql})) AS event_params",
    )
    frequent_errors = to_sorted_tuples(find_frequent_errors(events_df))
    assert [(text, errors) for text, _, errors in frequent_errors] == [
        ("common", total),
        ("just above", total),
    ]
    assert all(
        abs(count - frequencies[text] * total) <= 0.001 * total
        for text, count, _ in frequent_errors
    )


def test_templates_group_message_variants_by_root_cause(spark):
    # Synthetic messages. Each root cause has its own visitor, so a template that mixes causes has multiple visitors.
    rng = random.Random(3)

    def random_name() -> str:
        return "".join(rng.choices("abcdefghijklmnop", k=6))

    message_factories = [
        lambda: f"ReferenceError: {random_name()} is not defined",
        lambda: f"{random_name()} is not a function",
        lambda: f"TypeError: cannot read '{random_name()} {random_name()}' of undefined",
        lambda: f"TypeError: cannot write '{random_name()}' of undefined",
        lambda: f"Chunk {rng.randrange(99)} of {random_name()} failed to load from https://cdn.example/{random_name()}",
        lambda: f"StateError: module {random_name()} was closed by {random_name()}"
        + f"\n\tat {random_name()} (a.js:1)" * rng.randrange(900),
        lambda: rng.choice(["Script error.", " script  ERROR. "]),
        lambda: 404,
        lambda: rng.choice([503, "503"]),
    ]
    events = [
        exception(1, factory(), visitor=str(i))
        for i, factory in enumerate(message_factories)
        for _ in range(20)
    ]
    templates_df = error_message_templates(
        make_export_df(spark, *events, exception(1, None))
    )
    assert_rows_equal(
        templates_df.select("occurrences", "visitors"),
        [(20, 1)] * len(message_factories),
    )
    assert ("stateerror: module <*> was closed by <*>",) in to_sorted_tuples(
        templates_df.select("template")
    )
