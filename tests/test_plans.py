"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from clickloom.operators import timeline
from clickloom.plans.errors.table import website_errors
from clickloom.plans.export.flatten import events_flatten
from clickloom.plans.export.shards import deduplicate_events, write_shards
from clickloom.plans.pages.missing import page_views
from clickloom.plans.sessions.reports import purchase_funnel
from clickloom.plans.sessions.rollup import user_sessions
from clickloom.plans.visitors.automation import visitor_signals
from clickloom.plans.vitals.reports import (
    vitals_by_client_hints,
    vitals_daily_percentiles,
    vitals_worst_elements,
)
from clickloom.plans.vitals.summary import web_vitals_summary
from clickloom.plans.vitals.ttfb import ttfb_distribution
from clickloom.scratch import shared_scratch_dir, spooled
from clickloom.sources import files
from clickloom.sources.inputs import in_shard_range, read_events, read_export
from tests.comparing import assert_rows_equal
from tests.rows import march_utc

JIT_LIMIT_BYTES = 8000


@pytest.fixture
def events(spark, shop_source):
    return read_events(spark, shop_source)


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield get_physical_plan
    spark.conf.unset("spark.sql.adaptive.enabled")


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "shuffles"), [(user_sessions, 1), (page_views, 0), (website_errors, 0)]
)
def test_table_jobs_use_one_scan_with_predicate_pushdown(
    events, explain, job, shuffles
):
    plan = explain(job(events))
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (
        1,
        shuffles,
    )
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(event_name", plan)


def test_deduplication_uses_one_shuffle_and_clusters_events_by_date(events, explain):
    deduplicated_df = deduplicate_events(events)
    assert count_operators(explain(deduplicated_df), "Exchange") == 1
    partition_dates = (
        deduplicated_df.select(spark_partition_id().alias("task"), "event_date")
        .distinct()
        .collect()
    )
    assert len(partition_dates) < len({row.task for row in partition_dates}) + len(
        {row.event_date for row in partition_dates}
    )


def test_vitals_summary_uses_one_shuffle_and_one_sort(events, explain):
    plan = explain(web_vitals_summary(events, march_utc(31)))
    assert [
        count_operators(plan, name) for name in ("Scan parquet", "Exchange", r"Sort\b")
    ] == [1, 1, 1]


def test_visitor_signals_use_one_scan_and_no_join(events, explain):
    plan = explain(visitor_signals(events))
    assert count_operators(plan, "Scan") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("job", [user_sessions, website_errors, events_flatten])
def test_wide_projection_codegen_stays_below_jit_limit(events, explain, job):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(job(events), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_reports_prune_unused_columns_and_nested_fields(events, explain):
    def get_scanned_fields(df) -> set[str]:
        return set(
            re.findall(
                r"(\w+):(?:string|bigint|double)",
                re.search("ReadSchema: .*", explain(df))[0],
            )
        )

    assert get_scanned_fields(ttfb_distribution(events)) == {
        "event_name",
        "key",
        "double_value",
    }
    required_fields = {
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        "key",
        "int_value",
        "category",
    }
    assert get_scanned_fields(purchase_funnel(user_sessions(events))) == required_fields


def test_lookups_work_after_shuffle(events):
    assert_rows_equal(
        user_sessions(events.repartition(3)).drop("last_updated"),
        user_sessions(events).drop("last_updated"),
    )


@pytest.mark.parametrize("report", [vitals_daily_percentiles, vitals_by_client_hints])
def test_both_percentile_passes_share_one_scan(events, explain, monkeypatch, report):
    monkeypatch.setattr(timeline, "materialize", lambda df: df)
    plan = explain(report(events))
    assert (
        count_operators(plan, "Scan parquet"),
        count_operators(plan, "BroadcastExchange"),
    ) == (1, 0)


def test_hot_key_rows_are_hash_partitioned_by_key_and_slice(spark, explain, hot_keys):
    df = spark.range(100).selectExpr("id % 2 AS key", "id AS at")
    plan = explain(
        timeline.Timeline.of(df, ["key"], ["at"])
        .add(last_at=timeline.previous(col("at")))
        .sliced
    )
    assert count_operators(plan, "BroadcastExchange") == 0
    assert re.search(rf"hashpartitioning\(key#\w+, {timeline.SLICE_COLUMN}#", plan)


def test_ranking_applies_window_group_limit_before_shuffle(events, explain):
    assert re.search(
        r"WindowGroupLimit .* Partial", explain(vitals_worst_elements(events), "simple")
    )


def test_shard_range_filter_prunes_partitions(spark, events, target, explain):
    sharded_df = read_export(spark, write_shards(events, target).folder)
    assert re.search(
        r"PartitionFilters: .*>= 20240325",
        explain(sharded_df.where(in_shard_range("20240325", "20240331"))),
    )


def test_scratch_data_uses_configured_directory_and_is_removed_on_error(spark):
    scratch_dir = shared_scratch_dir(spark)
    assert spark.conf.get("spark.checkpoint.dir") in scratch_dir
    with pytest.raises(ZeroDivisionError), spooled(spark.range(3)) as df:
        spool_dir_name = df.inputFiles()[0].split("/")[-2]
        assert spool_dir_name in files.list_directory(spark, scratch_dir)
        raise ZeroDivisionError
    assert spool_dir_name not in files.list_directory(spark, scratch_dir)


def test_cluster_does_not_fall_back_to_local_scratch_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_scratch_dir(cluster_session)
