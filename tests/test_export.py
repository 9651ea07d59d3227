import gzip
import json
from datetime import date, datetime
from threading import Barrier

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from clickloom.plans.build import (
    build_report_tables,
    query_scheduled_table_build,
    report_table_inventory,
)
from clickloom.plans.export.collected import (
    query_collected_website_errors,
    vitals_to_export_events,
)
from clickloom.plans.export.flatten import events_flatten
from clickloom.plans.export.ingest import ingest_export_lines
from clickloom.plans.export.shards import (
    deduplicate_export,
    reconcile_intraday,
    shard_table,
    write_shards,
)
from clickloom.plans.export.validation import (
    validate_export,
    validation_report,
    validation_tables,
)
from clickloom.plans.pages.load_facts import (
    build_page_load_facts,
    page_load_fact_tables,
)
from clickloom.plans.vitals.summary import web_vitals_summary
from clickloom.sources.inputs import (
    read_dump_lines,
    read_events,
    read_export,
    read_shard_range,
    table_path,
)
from clickloom.sql import load_statement
from tests.comparing import (
    assert_rows_equal,
    to_records,
    run_statement,
    to_sorted_tuples,
)
from tests.rows import entry, event, make_export_df, make_input_df, march_utc
from tests.stopping import export_with_unreadable_shard, stop_after


def test_flatten_handles_invalid_timestamps_and_dates(spark):
    events_df = make_export_df(
        spark,
        event(
            "a",
            march_utc(1),
            event_timestamp=2**63 - 1,
            event_date="20240231",
            page_timestamp=2**63 - 1,
        ),
        event(
            "b",
            march_utc(1),
            event_timestamp=-1,
            event_date="2024031",
            page_timestamp=-0.5,
        ),
        event("c", march_utc(10, 7, 59), page_timestamp=1000.5),
        event("d", march_utc(11, 7)),
    )
    assert_rows_equal(
        events_flatten(events_df).select(
            "event_at", "event_date", "date_pt", "page_timestamp"
        ),
        [
            (None, None, None, None),
            (
                datetime(1969, 12, 31, 23, 59, 59, 999_999),
                None,
                date(1969, 12, 31),
                datetime(1969, 12, 31, 23, 59, 59, 999_000),
            ),
            (
                march_utc(10, 7, 59),
                date(2024, 3, 10),
                date(2024, 3, 9),
                datetime(1970, 1, 1, 0, 0, 1, 1_000),
            ),
            (march_utc(11, 7), date(2024, 3, 11), date(2024, 3, 11), None),
        ],
    )


def test_shards_preserve_nested_values(spark, awkward_source, target):
    events_df = read_events(spark, awkward_source)
    assert_rows_equal(
        read_export(spark, write_shards(events_df, target).folder), events_df
    )


def test_range_scan_prunes_out_of_range_shards(spark, target):
    shards = ["20240301", "20240302", "20240303", "intraday_20240303"]
    export_with_unreadable_shard(
        target,
        [event("a", march_utc(1), table_suffix=shard) for shard in shards],
        "20240301",
    )
    table_dir = shard_table(target, "events").folder
    assert_rows_equal(
        read_shard_range(spark, table_dir, "20240302", "20240309").select(
            "table_suffix"
        ),
        [("20240302",), ("20240303",)],
    )
    assert read_shard_range(spark, table_dir, "20250101", "20250102").isEmpty()


def test_reconciled_export_has_one_shard_per_day(spark, target):
    shards = ["20240301", "intraday_20240301", "intraday_20240302", "intraday_20240302"]
    reconcile_intraday(
        make_export_df(
            spark, *[event(shard, march_utc(1), table_suffix=shard) for shard in shards]
        ),
        target,
    )
    reconciled_df = read_export(
        spark, shard_table(target, "events_reconciled").folder
    ).select("table_suffix", "event_name")
    assert_rows_equal(
        reconciled_df,
        [("20240301", "20240301"), *[("20240302", "intraday_20240302")] * 2],
    )


def test_deduplication_keeps_earliest_daily_load_and_is_idempotent(spark, target):
    events_df = make_export_df(
        spark,
        event(
            "a",
            march_utc(1),
            user_id="intraday",
            loaded_at=march_utc(1),
            table_suffix="intraday_20240301",
        ),
        event("a", march_utc(1), user_id="kept", loaded_at=march_utc(2)),
        event("a", march_utc(1), user_id="again", loaded_at=march_utc(3)),
        event("a", march_utc(1), user_id="no list", event_params=None),
        event("a", march_utc(1), user_id="empty list", event_params=[]),
    )
    assert_rows_equal(
        deduplicate_export(events_df, target), [(date(2024, 3, 1), "a", 5, 3, 2, 1, 3)]
    )
    deduplicated_df = read_export(spark, shard_table(target, "events_distinct").folder)
    assert_rows_equal(
        deduplicated_df.select("user_id"), [("kept",), ("no list",), ("empty list",)]
    )
    assert_rows_equal(
        deduplicate_export(deduplicated_df, target, "again").select("removed_rows"),
        [(0,)],
    )


def test_deduplication_keeps_each_distinct_event_with_skewed_timestamps(
    spark, target, hot_keys
):
    skewed_events = [event("a", march_utc(1))] * 50 + [
        event("a", march_utc(1), f"visitor {i}") for i in range(20)
    ]
    events_df = make_export_df(
        spark, *skewed_events, *[event("a", march_utc(1, 1))] * 2
    )
    assert_rows_equal(
        deduplicate_export(events_df, target),
        [(date(2024, 3, 1), "a", 72, 22, 50, 0, 50)],
    )


def test_dump_files_round_trip_and_reingesting_a_file_replaces_its_rows(
    spark, shop_source, target, tmp_path
):
    original_df = (
        read_events(spark, shop_source)
        .where("table_suffix = '20240301'")
        .drop("loaded_at")
    )
    lines = [json.dumps(row) for row in to_records(original_df.drop("table_suffix"))]
    json_path = tmp_path / "events_20240301-0.json"
    gzip_path = tmp_path / "events_20240301-1.json.gz"
    # The first line is deliberately truncated.
    json_path.write_text("\n".join([lines[0][:40], *lines[1:50]]))
    gzip_path.write_bytes(gzip.compress("\n".join(lines[50:]).encode()))

    for _ in range(2):
        events, quarantine = ingest_export_lines(
            read_dump_lines(spark, f"{tmp_path}/events_*"), target, march_utc(2)
        )
        assert events.read().count() == len(lines) - 1
        assert_rows_equal(
            quarantine.read().select("file_name", "status", "line_text"),
            [(json_path.name, "malformed", lines[0][:40])],
        )

    json_path.write_text("\n".join(lines[:50]))
    events, quarantine = ingest_export_lines(
        read_dump_lines(spark, str(json_path)), target, march_utc(3)
    )
    assert_rows_equal(read_export(spark, events.folder).drop("loaded_at"), original_df)
    assert quarantine.read().isEmpty()


def test_validation_reports_each_failure_and_revalidation_overwrites_shard(
    spark, target
):
    duplicates = [entry("a", 1), entry("a", 1)]
    valid_events = [
        event(
            "LCP",
            march_utc(1),
            None,
            None,
            metric_id="",
            metric_value=0,
            session_engaged="-1.5",
        ),
        event(
            "lcp",
            march_utc(1),
            event_params=[entry(None, 1), entry(None, 2), entry("a", 1)],
            user_properties=duplicates[:1],
        ),
        event("scroll", march_utc(2), event_params=None),
    ]
    invalid_cases = [
        (event("a", march_utc(1), event_date="20240230"), "date"),
        (
            event("a", march_utc(1), event_timestamp=2**62, user_properties=duplicates),
            "date,repeated_key",
        ),
        (
            event("a", march_utc(1), session="7", session_engaged=""),
            "session_id,engaged",
        ),
        (
            event(
                "CLS",
                march_utc(1),
                metric_id="m",
                metric_value=float("nan"),
                session_engaged="1.",
            ),
            "engaged,vital",
        ),
        (event("INP", march_utc(1), metric_id=5, metric_value=1.0), "vital"),
    ]
    for _ in range(2):
        validate_export(
            make_export_df(spark, *valid_events, *[row for row, _ in invalid_cases]),
            target,
        )
    published, quarantined = validation_tables(target)
    assert_rows_equal(published.read(), make_export_df(spark, *valid_events))
    assert_rows_equal(
        quarantined.read().select("event_name", "faults"),
        [(row["event_name"], faults) for row, faults in invalid_cases],
    )

    validate_export(make_export_df(spark, valid_events[0]), target)
    assert_rows_equal(
        validation_report(target),
        [(shard, "none", "published", 1) for shard in ("20240301", "20240302")],
    )


def test_page_load_facts_deduplicate_captures_and_quarantine_orphans(
    spark, target, hot_keys
):
    loads = [
        {"load_id": 1, "started_at": march_utc(1, 23)},
        {"load_id": 2, "started_at": march_utc(2)},
    ]
    measurements = [(1, 900.0), (1, 1200.0), (1, float("inf")), (9, 5.0)]
    reports = [
        {
            "report_id": report_id,
            "load_id": load_id,
            "metric_name": "LCP",
            "metric_value": value,
        }
        for report_id, (load_id, value) in enumerate(measurements)
    ]
    errors = [
        {"error_id": 1, "load_id": 1, "node_name": "IMG"},
        {"error_id": 2, "load_id": 1, "node_name": ""},
    ]
    calls = [
        {"call_id": 1, "load_id": 1, "transport": "fetch", "status": 0},
        {"call_id": 2, "load_id": 1, "transport": "xhr", "ready_state": 4, "status": 0},
        {
            "call_id": 4,
            "load_id": 1,
            "transport": "xhr",
            "ready_state": 3,
            "status": 500,
        },
        {"call_id": 3, "transport": "beacon"},
    ]
    captures = {
        "vitals_reports": reports,
        "browser_errors": errors,
        "browser_calls": calls,
    }
    input_dfs = [
        make_input_df(spark, "page_loads", loads),
        *[make_input_df(spark, table, rows * 2) for table, rows in captures.items()],
    ]
    fact_table = build_page_load_facts(*input_dfs, target)
    assert fact_table.partitions() == {"2024-03-01", "2024-03-02"}
    metrics_df = fact_table.read().select(
        "load_id",
        "lcp",
        "resource_errors",
        "script_errors",
        "requests",
        "failed_requests",
    )
    assert_rows_equal(metrics_df, [(1, 1200.0, 1, 1, 2, 1), (2, None, 0, 0, 0, 0)])
    assert_rows_equal(
        page_load_fact_tables(target)[1].read(),
        [("vitals_reports", 3, 9), ("browser_calls", 3, None)],
    )


def test_self_collected_vitals_populate_vitals_summary(spark, target):
    report = {
        "report_id": 1,
        "load_id": 5,
        "reported_at": march_utc(1, 14),
        "metric_name": "LCP",
        "metric_value": 1500.0,
    }
    load = {
        "load_id": 5,
        "ga_session_id": 7,
        "page_location": "/a?b",
        "device_category": "mobile",
    }
    events_df = vitals_to_export_events(
        make_input_df(spark, "vitals_reports", [report] * 2),
        make_input_df(spark, "page_loads", [load]),
    )
    events_table = write_shards(events_df, target)
    assert events_table.partitions() == {"20240302"}
    summary_df = web_vitals_summary(
        read_export(spark, events_table.folder), march_utc(3)
    )
    assert_rows_equal(
        summary_df.select(
            "ga_session_id", "page_path", "device_category", "metric_value"
        ),
        [(7, "/a", "mobile", 1.5)],
    )


def test_self_collected_errors_match_reference_sql(spark, source):
    reference_sql = f"""
        WITH records AS (
            SELECT DISTINCT r.*, load_id, occurred_at
            FROM ({load_statement("normalize_browser_errors")}) r JOIN browser_errors USING (error_id)
            UNION ALL BY NAME
            SELECT DISTINCT r.*, load_id, occurred_at
            FROM ({load_statement("classify_request_errors")}) r JOIN browser_calls USING (call_id)
        )
        SELECT
            occurred_at AS event_timestamp, device_category, page_location, page_type, error_message, error_type,
            error_filename, error_lineno::VARCHAR AS error_lineno, error_object_type
        FROM records LEFT JOIN page_loads USING (load_id)
    """
    expected = run_statement(reference_sql, source)
    assert_rows_equal(
        query_collected_website_errors(spark, source).select(expected.schema.names),
        expected,
    )


def test_scheduled_build_inventory_matches_reference_sql(spark, shop_source):
    expected = []
    for name in (
        "user_sessions",
        "web_vitals_summary",
        "missing_pages",
        "website_errors",
    ):
        date_col, timestamp_col = (
            ("session_date_pt", "session_end_timestamp")
            if name == "user_sessions"
            else ["event_timestamp"] * 2
        )
        inventory_sql = f"SELECT '{name}', {date_col}::DATE, count(*), max({timestamp_col}) FROM ({load_statement(name)}) GROUP BY 2"
        expected += to_sorted_tuples(run_statement(inventory_sql, shop_source))
    assert_rows_equal(query_scheduled_table_build(spark, shop_source), expected)


def test_interrupted_build_resumes_from_incomplete_table(spark, target):
    events_df = make_export_df(
        spark,
        *[
            event(name, march_utc(1, 10))
            for name in ("page_view", "page_view", "LCP", "exception")
        ],
    )
    source = write_shards(events_df, target).folder
    build_report_tables(
        source, target, march_utc(2), ["user_sessions", "web_vitals_summary"]
    )
    with stop_after("_write"):
        build_report_tables(source, target, march_utc(2))
    assert build_report_tables(source, target, march_utc(2)) == [
        "missing_pages",
        "website_errors",
    ]
    expected_counts = [
        ("user_sessions", 1),
        ("web_vitals_summary", 1),
        ("missing_pages", 2),
        ("website_errors", 1),
    ]
    assert_rows_equal(
        report_table_inventory(target).select("table_name", "row_count"),
        expected_counts,
    )


def test_build_writes_tables_concurrently_and_preserves_spark_conf(
    spark, target, monkeypatch
):
    source = write_shards(
        make_export_df(
            spark, event("page_view", march_utc(1)), event("exception", march_utc(1))
        ),
        target,
    ).folder
    original_conf = spark.conf.getAll
    write_barrier = Barrier(2, timeout=30)
    original_write = DataFrameWriter.parquet

    def write_after_barrier(writer, path):
        write_barrier.wait()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_barrier)
    tables = build_report_tables(
        source, target, march_utc(2), ["missing_pages", "website_errors"]
    )
    assert_rows_equal(
        report_table_inventory(target, tables).select("row_count"), [(1,), (1,)]
    )
    assert spark.conf.getAll == original_conf


def test_build_rejects_missing_columns_before_writing(
    spark, shop_source, target, tmp_path
):
    source = table_path(str(tmp_path), "export_events")
    without_geo_df = read_events(spark, shop_source).drop("geo")
    without_geo_df.withColumn(
        "device", col("device").dropFields("category")
    ).write.parquet(source)
    with pytest.raises(ValueError, match="lacks device.category, geo$"):
        build_report_tables(source, target, march_utc(2))
    assert not (tmp_path / "warehouse").exists()
