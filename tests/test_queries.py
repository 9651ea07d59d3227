"""Compare every query that has an exact result with its reference SQL or brute-force implementation."""

import pytest

from clickloom.registry import named_queries
from clickloom.sources.schemas import TABLE_SCHEMAS
from clickloom.sql import load_statement, statement_files
from tests import brute_force
from tests.comparing import assert_rows_equal, to_records, run_statement
from tests.rows import event, march_utc, write_source

QUERIES = named_queries()
TIME_DEPENDENT_QUERIES = ("user_sessions", "web_vitals_summary")


@pytest.mark.parametrize("name", statement_files())
def test_query_matches_reference_sql(spark, source, name):
    original_conf = spark.conf.getAll
    result = QUERIES[name](spark, source)
    assert spark.conf.getAll == original_conf
    if name in TIME_DEPENDENT_QUERIES:
        assert result.select("last_updated").dropna().distinct().count() == 1
        result = result.drop("last_updated")
    expected = run_statement(load_statement(name), source)
    assert expected.num_rows > 0
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    "name",
    [
        "channel_removal_effects",
        "export_json_ingest",
        "jsonld_breakage_periods",
        "notified_shard_reload",
        "page_click_depth",
        "page_importance",
        "redirect_suggestions",
        "resource_notifications",
    ],
)
def test_query_matches_brute_force(spark, source, name):
    expected = getattr(brute_force, name)(source)
    assert expected
    original_conf = spark.conf.getAll
    assert_rows_equal(QUERIES[name](spark, source), expected, tolerance=1e-7)
    assert spark.conf.getAll == original_conf


def test_jsonld_errors_match_html_parser(spark, source):
    errors = QUERIES["jsonld_errors"](spark, source)
    assert_rows_equal(
        errors.drop("error_message", "description"), brute_force.jsonld_errors(source)
    )
    assert all(
        row["description"] == "JSON-LD: " + row["error_message"]
        for row in to_records(errors)
    )


@pytest.fixture(scope="module")
def empty_source(spark, tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in TABLE_SCHEMAS}
    )


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - statement_files().keys() | {"identity_stitching"})
)
def test_iterative_sketch_and_model_queries_handle_empty_tables(
    spark, empty_source, name
):
    assert QUERIES[name](spark, empty_source).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "abandoned_carts",
        "error_preceding_action",
        "inactivity_sessions",
        "ordered_checkout_funnel",
        "page_transitions",
    ],
)
def test_extreme_timestamp_differences_do_not_overflow(spark, tmp_path, name):
    min_ts_events = [
        event(event_name, march_utc(1), event_timestamp=-(2**63), page_location="/")
        for event_name in ("page_view", "view_item")
    ]
    max_ts_events = [
        event(event_name, march_utc(1), event_timestamp=2**63 - 1, page_location="/")
        for event_name in ("page_view", "add_to_cart")
    ]
    source = write_source(
        tmp_path,
        export_events=[
            *min_ts_events,
            event("exception", march_utc(1)),
            *max_ts_events,
        ],
    )
    assert QUERIES[name](spark, source).collect()
