"""Tests for account erasure. All accounts and addresses in this module are synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickloom.operators import joins
from clickloom.plans.event_tables import with_event_day
from clickloom.plans.export.shards import shard_table, write_shards
from clickloom.plans.sessions.rollup import user_sessions
from clickloom.plans.sessions.table import (
    build_sessions,
    sessions_table,
    upsert_sessions,
)
from clickloom.plans.visitors.erasure import erase_accounts
from clickloom.plans.vitals.summary import (
    build_web_vitals_summary,
    vitals_table,
    web_vitals_summary,
)
from clickloom.session import temporary_settings
from clickloom.sources.warehouse import Table
from tests.comparing import assert_rows_equal
from tests.rows import event, make_export_df, march_utc, make_df
from tests.stopping import stop_after

ERASED_EVENTS = [
    event(
        "page_view",
        march_utc(3, 10),
        "kiosk",
        3,
        user_id="secret",
        page_location="/secret",
    ),
    event("first_visit", march_utc(2, 10), "secret phone", 8),
    event("page_view", march_utc(2, 11), "secret phone", 8, user_id=""),
    event(
        "LCP", march_utc(2, 11), "secret phone", 8, metric_id="secret", metric_value=1.0
    ),
    event("scroll", march_utc(6, 10), "secret phone", None, user_id="secret"),
    event("scroll", march_utc(6, 10), None, None, user_id="secret"),
    event("page_view", march_utc(4, 11), "kiosk", 3, medium="secret"),
]
RETAINED_EVENTS = [
    # Another account on the shared browser; after erasure, its session starts a day later.
    event("page_view", march_utc(4, 10), "kiosk", 3, user_id="other"),
    # An unrelated visitor sharing an erased session's ID; their metric was labelled by that session's first_visit.
    event("LCP", march_utc(8, 10), "stranger", 8, metric_id="m", metric_value=2.0),
    # An unrelated visitor sharing an erased session's ID; their rows are unaffected.
    *[
        event(name, march_utc(9, 10), "bystander", 3, metric_id="n", user_id="")
        for name in ("page_view", "CLS")
    ],
    event("scroll", march_utc(6, 10), None, None),
]


@pytest.fixture
def erase(spark, target):
    events_df = write_shards(
        make_export_df(spark, *ERASED_EVENTS, *RETAINED_EVENTS * 2), target
    ).read()
    upsert_sessions(events_df, target, march_utc(10))
    build_web_vitals_summary(events_df, target, march_utc(10))
    requests_df = make_df(
        spark,
        "user_id string",
        [("secret",), ("secret",), ("unknown",), ("",), (None,)],
    )
    return lambda: erase_accounts(
        requests_df, shard_table(target, "events"), march_utc(11)
    )


def list_table_files(target) -> set[Path]:
    return set(Path(target.folder.removeprefix("file:")).glob("*/*=*/*.parquet"))


def assert_erased(spark, target) -> None:
    retained_df = make_export_df(spark, *RETAINED_EVENTS * 2)
    assert_rows_equal(shard_table(target, "events").read(), retained_df)
    assert_rows_equal(
        sessions_table(target).read().drop("last_updated"),
        user_sessions(retained_df).drop("last_updated"),
    )
    vitals_df = with_event_day(web_vitals_summary(retained_df, march_utc(11)))
    assert_rows_equal(
        vitals_table(target).read().drop("last_updated"), vitals_df.drop("last_updated")
    )
    assert not [
        path
        for path in list_table_files(target)
        if "secret" in str(pq.ParquetFile(path).read().to_pylist())
    ]


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(
    spark, target, erase, hot_keys
):
    unaffected_files = {
        path for path in list_table_files(target) if path.parent.name.endswith("09")
    }
    assert len(unaffected_files) >= 3
    erase()
    assert_erased(spark, target)
    files_after_erasure = list_table_files(target)
    assert unaffected_files <= files_after_erasure
    erase()
    assert list_table_files(target) == files_after_erasure


@pytest.mark.parametrize("table", ["user_sessions", "events"])
def test_interrupted_erasure_completes_on_retry(spark, target, erase, table):
    with stop_after("_swap", of_table=table):
        erase()
    erase()
    assert_erased(spark, target)


def test_requests_over_broadcast_limit_do_not_shuffle_unrelated_rows(
    spark, target, monkeypatch, capsys
):
    unrelated_events = [
        event("page_view", march_utc(3, 10), f"stranger {i}", 100 + i)
        for i in range(300)
    ]
    events_table = write_shards(
        make_export_df(spark, ERASED_EVENTS[0], *unrelated_events), target
    )
    build_sessions(events_table.read(), target, march_utc(10))
    original_rewrite = Table.rewrite
    max_shuffled_rows = {}

    def rewrite_with_shuffle_metrics(table, partitions, rows, **properties):
        rows.collect()
        rows.explain("formatted")
        row_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
        )
        max_shuffled_rows[table.name] = max(map(float, row_counts))
        original_rewrite(table, partitions, rows, **properties)

    monkeypatch.setattr(Table, "rewrite", rewrite_with_shuffle_metrics)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        erase_accounts(
            make_df(spark, "user_id string", [("secret",)]), events_table, march_utc(11)
        )
    assert max_shuffled_rows == {"user_sessions": 1, "events": 1}
    assert_rows_equal(events_table.read(), make_export_df(spark, *unrelated_events))


def test_erasure_distinguishes_colliding_account_and_browser_ids(spark, target):
    colliding_events = [
        event("scroll", march_utc(3), "secret"),
        event("scroll", march_utc(3), "laptop", user_id="kiosk"),
    ]
    events_table = write_shards(
        make_export_df(spark, ERASED_EVENTS[0], *colliding_events), target
    )
    erase_accounts(
        make_df(spark, "user_id string", [("secret",)]), events_table, march_utc(11)
    )
    assert_rows_equal(events_table.read(), make_export_df(spark, *colliding_events))
