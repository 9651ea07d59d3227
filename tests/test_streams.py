"""Test that streaming queries produce the same tables regardless of micro-batch boundaries and restarts."""

from datetime import timedelta

import pytest

from clickloom.plans.export.shards import write_shards
from clickloom.session import temporary_settings
from clickloom.sources.inputs import stream_table, table_path
from clickloom.sql import load_statement
from clickloom.streaming import browser, events, notifications
from clickloom.streaming.runner import ROCKSDB_STATE_CONF
from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_rows_equal, run_statement
from tests.rows import event, make_export_df, march_utc, write_source
from tests.stopping import list_data_files, corrupt_partition, stop_after

TABLES = generate_edge_case_tables(seed=2)

STREAM_CASES = {
    "stream_website_errors": (
        events.start_website_errors,
        events.live_errors_table,
        "insert_missing",
        ["export_events"],
    ),
    "stream_user_sessions": (
        events.start_user_sessions,
        events.live_sessions_table,
        "append",
        ["export_events"],
    ),
    "stream_hourly_traffic": (
        events.start_hourly_traffic,
        events.hourly_traffic_table,
        "append",
        ["export_events"],
    ),
    "stream_request_error_alerts": (
        browser.start_request_error_alerts,
        browser.alerts_table,
        "append",
        ["browser_calls"],
    ),
    "stream_latest_vitals": (
        browser.start_latest_vitals,
        browser.latest_vitals_table,
        "append",
        ["vitals_reports"],
    ),
    "stream_errors_with_page_context": (
        browser.start_errors_with_page_context,
        browser.errors_in_context_table,
        "insert_missing",
        ["browser_errors", "page_loads"],
    ),
}


def run_batches_with_replay(
    spark, source_dir, inputs: list[str], start_query, write_method: str
) -> None:
    """Stream out-of-order rows in two batches. The second is written, interrupted before its commit, then replayed."""

    def run_stream() -> None:
        start_query(
            *[stream_table(spark, str(source_dir), table) for table in inputs]
        ).awaitTermination()

    write_source(source_dir, **{table: TABLES[table][0::2] for table in inputs})
    run_stream()
    write_source(source_dir, **{table: TABLES[table][1::2] for table in inputs})
    with stop_after(write_method):
        run_stream()
    run_stream()


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_handles_out_of_order_rows_and_batch_replay(
    spark, target, tmp_path, name
):
    start_query, open_table, write_method, inputs = STREAM_CASES[name]
    with temporary_settings(spark, ROCKSDB_STATE_CONF):
        run_batches_with_replay(
            spark,
            tmp_path,
            inputs,
            lambda *streams: start_query(*streams, target),
            write_method,
        )
    expected = run_statement(load_statement(name), str(tmp_path))
    assert_rows_equal(open_table(target).read().select(expected.schema.names), expected)


@pytest.mark.parametrize("name", list(STREAM_CASES)[2:5])
def test_long_watermark_delay_does_not_change_results(
    spark, target, awkward_source, name
):
    start_query, open_table, _, inputs = STREAM_CASES[name]
    start_query(
        *[stream_table(spark, awkward_source, table) for table in inputs],
        target,
        max_lateness="90 days"
    ).awaitTermination()
    expected = run_statement(load_statement(name), awkward_source)
    assert_rows_equal(open_table(target).read().select(expected.schema.names), expected)


def test_watermark_evicts_state_and_drops_late_rows(spark, target, tmp_path):
    for days in ([1, 20], [1, 20]):
        source = write_source(
            tmp_path, export_events=[event("page_view", march_utc(day)) for day in days]
        )
        query = events.start_hourly_traffic(
            stream_table(spark, source, "export_events"), target, max_lateness="3 days"
        )
        query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1, 1]
    assert_rows_equal(
        events.hourly_traffic_table(target).read().select("hour_start", "page_views"),
        [(march_utc(1), 1), (march_utc(20), 2)],
    )


def test_late_event_appends_one_change_row_without_rewriting_partitions(
    spark, target, tmp_path
):
    def run_stream(*rows: dict):
        source = write_source(tmp_path, export_events=list(rows))
        events.start_user_sessions(
            stream_table(spark, source, "export_events"), target
        ).awaitTermination()
        return events.live_sessions_table(target)

    run_stream(
        *[
            event("page_view", march_utc(1 + session_id % 9), session=session_id)
            for session_id in range(90)
        ]
    ).compact()
    compacted_files = list_data_files(events.live_sessions_table(target).settled)
    table = run_stream(event("page_view", march_utc(1, 1), session=0))
    assert list_data_files(table.settled) == compacted_files
    assert table.changes.read().count() == 1
    assert_rows_equal(
        table.read().groupBy("session_page_view_count").count(), [(1, 89), (2, 1)]
    )


def test_errors_join_page_loads_across_midnight_with_partition_pruning(
    spark, target, tmp_path, hot_keys
):
    def run_stream(errors: list[tuple], loads: list[tuple]):
        source = write_source(
            tmp_path,
            browser_errors=[
                dict(zip(["error_id", "load_id", "occurred_at"], error))
                for error in errors
            ],
            page_loads=[dict(zip(["load_id", "started_at"], load)) for load in loads],
        )
        inputs = [
            stream_table(spark, source, table)
            for table in ("browser_errors", "page_loads")
        ]
        query = browser.start_errors_with_page_context(*inputs, target)
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []

    hot_key_errors = [(100 + i, 2, march_utc(6, 0, 30)) for i in range(20)]
    run_stream(
        [*hot_key_errors, (1, 2, march_utc(6, 0, 30, 1e-6))],
        [(1, march_utc(1)), (3, march_utc(9))],
    )
    _, loads = browser.context_input_tables(target)
    corrupt_partition(loads, "2024-03-01")
    run_stream(
        [
            hot_key_errors[0],
            (2, 3, march_utc(9, 0, -1)),
            (3, 3, march_utc(9, 0, -1, -1e-6)),
        ],
        [(2, march_utc(5, 23, 30)), (3, march_utc(9))],
    )
    matched = (
        browser.errors_in_context_table(target)
        .read()
        .select("error_id", "seconds_since_load")
    )
    assert_rows_equal(
        matched, [(2, -60.0), *[(error[0], 3600.0) for error in hot_key_errors]]
    )
    assert_rows_equal(
        loads.read(loads.partitions() - {"2024-03-01"}).select("load_id"), [(2,), (3,)]
    )


def test_late_successful_requests_retract_alerts(spark, target, tmp_path):
    def run_and_count_alerts(call_ids: range, status: int) -> int:
        base_time = march_utc(1, 12)
        calls = [
            {
                "call_id": n,
                "occurred_at": base_time + timedelta(seconds=n),
                "transport": "fetch",
                "status": status,
            }
            for n in call_ids
        ]
        source = write_source(tmp_path, browser_calls=calls)
        browser.start_request_error_alerts(
            stream_table(spark, source, "browser_calls"), target
        ).awaitTermination()
        return browser.alerts_table(target).read().count()

    assert [
        run_and_count_alerts(range(3), 500),
        run_and_count_alerts(range(3, 12), 200),
        run_and_count_alerts(range(12, 13), 200),
    ] == [4, 4, 0]


def test_each_message_is_written_to_outbox_or_rejected_exactly_once(
    spark, target, tmp_path
):
    def start_query(messages):
        return notifications.start_resource_notifications(
            messages, target, "https://hooks.example/notify", "site1"
        )

    run_batches_with_replay(
        spark, tmp_path, ["log_messages"], start_query, "insert_missing"
    )
    outbox, rejected = notifications.notification_tables(target)
    expected = brute_force.resource_notifications(str(tmp_path))
    bodies = {
        message["message_id"]: message["body"] for message in TABLES["log_messages"]
    }
    assert_rows_equal(
        outbox.read().select("message_id", "request_url"),
        [(n, url) for n, is_rejected, _, url in expected if not is_rejected],
    )
    assert_rows_equal(
        rejected.read().select("message_id", "body"),
        [(n, bodies[n]) for n, is_rejected, *_ in expected if is_rejected],
    )


def test_repeated_notifications_do_not_duplicate_rows(spark, target, tmp_path):
    source = table_path(
        write_source(tmp_path, export_events=TABLES["export_events"]), "export_events"
    )

    def start_query(messages):
        return notifications.start_shard_reload(messages, source, target)

    run_batches_with_replay(
        spark, tmp_path, ["log_messages"], start_query, "overwrite_partitions"
    )
    assert_rows_equal(
        notifications.reload_status(target),
        brute_force.notified_shard_reload(str(tmp_path)),
    )
    assert notifications.reload_tables(target)[0].partitions() == {
        "20240301",
        "20240310",
        "20240326",
    }


def test_notification_reloads_a_rewritten_shard(spark, target, tmp_path):
    body = '{"protoPayload": {"resourceName": "d/tables/events_20240301"}}'
    for message_id, names in enumerate([["first"], ["first", "late"], []]):
        source = write_shards(
            make_export_df(
                spark,
                event("other day", march_utc(2)),
                *[event(name, march_utc(1)) for name in names]
            ),
            target,
        )
        folder = write_source(
            tmp_path,
            log_messages=[
                {"message_id": message_id, "published_at": march_utc(2), "body": body}
            ],
        )
        notifications.start_shard_reload(
            stream_table(spark, folder, "log_messages"), source.folder, target
        ).awaitTermination()
        assert_rows_equal(
            notifications.reload_tables(target)[0].read().select("event_name"),
            [(name,) for name in names],
        )
