"""Test that events are written to shards without a sort, which would spill several times their stored size."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from clickloom.plans.export import ingest, shards, validation
from clickloom.session import temporary_settings
from clickloom.sources import warehouse
from clickloom.sources.inputs import read_events, read_table
from clickloom.streaming.notifications import query_notified_shard_reload
from tests.comparing import assert_rows_equal
from tests.rows import event, march_utc, write_source

MANY_DAYS = [march_utc(1 + day) for day in range(warehouse.MAX_OPEN_FILES)]


@pytest.fixture
def mixed_source(tmp_path) -> str:
    """Write one file with three interleaved shards, each with a valid event and a Web Vitals event with no value."""
    events = [
        event(name, march_utc(day))
        for name in ("page_view", "LCP")
        for day in (25, 26, 27)
    ]
    return write_source(tmp_path, export_events=events)


@pytest.fixture
def scattered_source(tmp_path) -> str:
    """Like `mixed_source`, but with just enough shards to trigger a sort in a task that writes to all of them."""
    events = [event(name, day) for name in ("page_view", "LCP") for day in MANY_DAYS]
    return write_source(tmp_path, export_events=events)


def max_shards_per_task(table: warehouse.Table) -> int:
    """Return the maximum number of shards written by a single task, based on the task numbers in the file names."""
    return max(
        Counter(
            re.search(r"/part-(\d+)-", path)[1] for path in table.read().inputFiles()
        ).values()
    )


@pytest.fixture
def detours(spark, tmp_path, monkeypatch) -> list[list[str]]:
    """Record, at the time of each event write, the sorts and shuffles Spark plans for a shard-partitioned insert."""
    probe_table = warehouse.Warehouse(spark, str(tmp_path / "probe")).table(
        "probe", "table_suffix"
    )
    probe_table.create_if_absent(
        StructType.fromDDL("event_name string, table_suffix string")
    )
    explain_sql = f"EXPLAIN INSERT INTO {probe_table.identifier} SELECT event_name, table_suffix FROM {{rows}}"
    operators_per_write = []

    def with_plan_capture(original_write):
        def explain_and_write(writer, *args, **kwargs):
            if "event_params" in writer._df.columns:
                plan = spark.sql(explain_sql, rows=writer._df).first().plan
                assert "WriteFiles" in plan
                operators_per_write.append(re.findall(r"\b(Sort|Exchange) ", plan))
            original_write(writer, *args, **kwargs)

        return explain_and_write

    for method in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return operators_per_write


def test_shards_are_written_without_a_sort(spark, mixed_source, detours):
    scans = shards.query_shard_range_scan(spark, mixed_source)
    assert detours == [[]]
    assert_rows_equal(scans.select("event_count"), [(2,)] * 9)


def test_write_preserves_events_when_shards_exceed_open_file_limit(
    spark, mixed_source, target, monkeypatch
):
    monkeypatch.setattr(warehouse, "MAX_OPEN_FILES", 2)
    events = read_events(spark, mixed_source)
    assert_rows_equal(shards.write_shards(events, target).read(), events)


def test_reconciled_days_are_written_without_a_sort(
    spark, mixed_source, tmp_path, target, detours
):
    intraday = [
        event("scroll", march_utc(day), table_suffix=f"intraday_202403{day}")
        for day in (27, 28)
    ]
    write_source(tmp_path, export_events=intraday)
    shards.reconcile_intraday(read_events(spark, mixed_source), target)
    assert detours == [[]]
    counts_by_shard = (
        shards.shard_table(target, "events_reconciled")
        .read()
        .groupBy("table_suffix")
        .count()
    )
    assert_rows_equal(
        counts_by_shard,
        [("20240325", 2), ("20240326", 2), ("20240327", 2), ("20240328", 1)],
    )


def test_events_are_validated_and_revalidated_without_a_sort(
    spark, mixed_source, target, detours
):
    for _ in range(2):
        report = validation.query_export_event_validation(spark, mixed_source, target)
    assert detours == [[]] * 4
    assert_rows_equal(
        report.select("faults", "event_count"), [("none", 1), ("vital", 1)] * 3
    )


def test_notified_shards_are_copied_and_replaced_without_a_sort(
    spark, mixed_source, tmp_path, target, detours
):
    # The log messages are synthetic.
    body = '{"protoPayload": {"resourceName": "d/tables/events_202403%d"}}'
    for first_id in (100, 200):
        messages = [
            {
                "message_id": first_id + day,
                "published_at": march_utc(28),
                "body": body % day,
            }
            for day in (25, 26)
        ]
        write_source(tmp_path, log_messages=messages)
        status = query_notified_shard_reload(spark, mixed_source, target)
    assert detours == [[]] * 2
    assert_rows_equal(
        status.select("table_suffix", "event_count"), [("20240325", 2), ("20240326", 2)]
    )


def test_reconciliation_tasks_stay_below_open_file_limit(
    spark, scattered_source, target
):
    shards.query_intraday_shard_reconcile(spark, scattered_source, target)
    table = shards.shard_table(target, "events_reconciled")
    assert max_shards_per_task(table) < warehouse.MAX_OPEN_FILES
    assert_rows_equal(
        table.read().drop("kept_from"), read_events(spark, scattered_source)
    )


def test_shard_range_split_is_skipped_when_each_task_has_few_shards(spark, tmp_path):
    for days in (MANY_DAYS[:1], MANY_DAYS[1:]):
        write_source(tmp_path, export_events=[event("page_view", day) for day in days])
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        events = read_events(spark, str(tmp_path))
        assert shards.split_by_shard_ranges(events) is events


def test_shard_range_split_preserves_duplicates_and_edge_case_shard_names(
    spark, scattered_source, tmp_path
):
    edge_case_events = [
        event("scroll", march_utc(1), table_suffix=name)
        for name in (None, "", "intraday_20240301", "ｚ", "😀")
    ]
    write_source(tmp_path, export_events=edge_case_events * 2)
    events = read_events(spark, scattered_source)
    assert_rows_equal(shards.split_by_shard_ranges(events), events)


def test_shard_write_tasks_stay_below_open_file_limit(spark, scattered_source, target):
    shards.query_shard_range_scan(spark, scattered_source, target=target)
    table = shards.shard_table(target, "events")
    assert max_shards_per_task(table) < warehouse.MAX_OPEN_FILES
    assert_rows_equal(table.read(), read_events(spark, scattered_source))


def test_ingestion_tasks_stay_below_open_file_limit(
    spark, scattered_source, tmp_path, target
):
    lines = [
        {
            "line_id": line_id,
            "file_name": f"events_{day:%Y%m%d}-0.json",
            "line_text": json.dumps(
                {
                    "event_name": "scroll",
                    "event_date": f"{day:%Y%m%d}",
                    "event_timestamp": 1,
                }
            ),
        }
        for line_id, day in enumerate(MANY_DAYS)
    ]
    write_source(tmp_path, export_lines=lines)
    table, _ = ingest.ingest_export_lines(
        read_table(spark, scattered_source, "export_lines"), target, march_utc(1)
    )
    assert max_shards_per_task(table) < warehouse.MAX_OPEN_FILES
    assert_rows_equal(
        table.read().select("table_suffix"), [(f"{day:%Y%m%d}",) for day in MANY_DAYS]
    )


def test_validation_and_revalidation_tasks_stay_below_open_file_limit(
    spark, scattered_source, target
):
    events = read_events(spark, scattered_source)
    for _ in range(2):
        validation.validate_export(events, target)
        for table, name in zip(
            validation.validation_tables(target), ("page_view", "LCP")
        ):
            assert max_shards_per_task(table) < warehouse.MAX_OPEN_FILES
            assert_rows_equal(
                table.read().drop("faults"), events.where(events.event_name == name)
            )


def test_shard_reload_tasks_stay_below_open_file_limit(
    spark, scattered_source, tmp_path, target
):
    # The log messages are synthetic.
    bodies = [
        json.dumps({"protoPayload": {"resourceName": f"d/tables/events_{day:%Y%m%d}"}})
        for day in MANY_DAYS
    ]
    for first_id in (100, 200):
        bodies_with_ids = enumerate(bodies, first_id)
        messages = [
            {"message_id": message_id, "published_at": march_utc(99), "body": body}
            for message_id, body in bodies_with_ids
        ]
        write_source(tmp_path, log_messages=messages)
        query_notified_shard_reload(spark, scattered_source, target)
        table = shards.shard_table(target, "events_copy")
        assert max_shards_per_task(table) < warehouse.MAX_OPEN_FILES
        assert_rows_equal(table.read(), read_events(spark, scattered_source))
