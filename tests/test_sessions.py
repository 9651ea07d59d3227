from datetime import UTC, date

import pytest

from clickloom.plans.export.shards import write_shards
from clickloom.plans.replay import replay_job
from clickloom.plans.sessions.attribution import (
    channel_removal_effects,
    attribute_revenue,
)
from clickloom.plans.sessions.audits import inactivity_sessions, detect_session_drift
from clickloom.plans.sessions.checkout import abandoned_carts, ordered_funnel
from clickloom.plans.sessions.reports import daily_traffic_overview
from clickloom.plans.sessions.rollup import user_sessions
from clickloom.plans.sessions.table import (
    build_sessions,
    expire_partitions,
    refresh_sessions,
    session_index_table,
    sessions_table,
    set_retention,
    upsert_sessions,
)
from clickloom.sources.inputs import read_export
from tests.comparing import assert_rows_equal, to_records
from tests.rows import entry, event, make_export_df, march_utc, make_df
from tests.stopping import (
    list_data_files,
    export_with_unreadable_shard,
    corrupt_partition,
    stop_after,
)


def make_daily_views(*days: int) -> list[dict]:
    """Build one page view per day, with the day as its session ID. Site and Pacific dates both fall on that day."""
    return [event("page_view", march_utc(day, 10), session=day) for day in days]


def read_session_view_counts(table):
    return table.read().select("ga_session_id", "session_page_view_count")


def test_session_takes_the_earliest_non_null_values_of_its_own_events(spark):
    events = make_export_df(
        spark,
        event(
            "session_start",
            march_utc(1, 7, 59),
            page_location="/landing",
            page_type="ignored",
            session_engaged="junk",
        ),
        event(
            "page_view",
            march_utc(1, 8, 1),
            page_type=404,
            medium="later",
            geo={"country": "B"},
            currency="ignored",
        ),
        event("page_view", march_utc(1, 8, 0), page_location="/second", medium="zine"),
        event(
            "purchase", march_utc(1, 14), usd=10.0, currency="AUD", geo={"country": "A"}
        ),
        event("scroll", march_utc(2), session_engaged="1"),
    )
    (session,) = to_records(user_sessions(events, march_utc(5)))
    assert len(session) == 43
    expected = {
        "unique_session_id": "v.1",
        "session_date_pt": date(2024, 2, 29),
        "session_date": date(2024, 3, 1),
        "last_updated": march_utc(5),
        "session_end_timestamp": march_utc(1, 14),
        "session_landing_page": "/landing",
        "session_landing_page_type": "404",
        "session_medium": "zine",
        "session_country": "B",
        "session_purchase_currency": "AUD",
        "session_engaged": False,
    }
    assert {name: session[name] for name in expected} == expected


def test_session_requires_both_ids_and_a_page_view(spark):
    events = make_export_df(
        spark,
        event("page_view", march_utc(1), visitor=None),
        event("page_view", march_utc(1), session=None),
        event(
            "page_view",
            march_utc(1),
            event_params=[entry("ga_session_id", "7"), entry("ga_session_id", 7)],
        ),
        event("purchase", march_utc(1), session=2),
        event(
            "page_view",
            march_utc(1),
            event_params=[entry("ga_session_id", 3), entry("ga_session_id", 4)],
        ),
    )
    assert_rows_equal(
        user_sessions(events).select("ga_session_id", "session_purchase_revenue"),
        [(3, None)],
    )


def test_report_on_stored_table_matches_fresh_rollup(spark, target):
    events = make_export_df(spark, *make_daily_views(1, 1, 2))
    table = build_sessions(events, target, march_utc(3))
    assert table.properties["description"] == "Version 5.8"
    assert table.partitions() == {"2024-03-01", "2024-03-02"}
    assert_rows_equal(
        daily_traffic_overview(table.read()),
        daily_traffic_overview(user_sessions(events)),
    )


def test_refresh_replaces_three_days_and_prunes_older_shards(spark, target):
    refresh_sessions(
        make_export_df(spark, *make_daily_views(1, 2, 3, 4, 5)),
        target,
        march_utc(5, 22),
    )
    updated_events = export_with_unreadable_shard(
        target, make_daily_views(1, 2, 2, 3, 3, 5, 6, 7), "20240302"
    )
    table = refresh_sessions(updated_events, target, march_utc(6, 22))
    assert_rows_equal(
        read_session_view_counts(table), [(1, 1), (2, 1), (3, 2), (5, 1), (6, 1)]
    )


def test_drift_report_detects_session_split_at_refresh_cutoff(spark, target):
    events = make_export_df(
        spark, *make_daily_views(1, 5), event("page_view", march_utc(3, 10), session=1)
    )
    refresh_sessions(events, target, march_utc(5, 22))
    table = refresh_sessions(events, target, march_utc(6, 22))
    assert_rows_equal(
        detect_session_drift(table.read(), user_sessions(events)),
        [("v", 1, "split", 2, 3, 2)],
    )


def test_interrupted_refresh_recovers_without_data_loss(spark, target):
    # This session is replaced, but shares its Pacific date partition with a retained session dated before the cutoff.
    boundary_event = event("page_view", march_utc(2, 20), session=9)
    refresh_sessions(
        make_export_df(spark, boundary_event, *make_daily_views(2, 5)),
        target,
        march_utc(5, 22),
    )
    updated_events = make_export_df(
        spark, boundary_event, *make_daily_views(2, 5, 5, 10)
    )
    with stop_after("_swap", losing="session_date_pt=2024-03-02"):
        refresh_sessions(updated_events, target, march_utc(10, 22))
    assert_rows_equal(
        read_session_view_counts(
            refresh_sessions(updated_events, target, march_utc(10, 22))
        ),
        [(2, 1), (9, 1), (5, 2), (10, 1)],
    )


@pytest.mark.parametrize("job", [refresh_sessions, upsert_sessions])
def test_interrupted_initial_load_restarts_from_scratch(spark, target, job):
    events = make_export_df(spark, *make_daily_views(1, 9))
    with stop_after("_write", of_table="user_sessions"):
        job(events, target, march_utc(9, 22))
    assert_rows_equal(
        read_session_view_counts(job(events, target, march_utc(9, 22))),
        [(1, 1), (9, 1)],
    )


def test_rebuild_and_day_limit_apply_only_to_outdated_table_version(spark, target):
    events = make_export_df(
        spark,
        *make_daily_views(1, 7, 9),
        event("page_view", march_utc(9), session=0, table_suffix="intraday_20240309"),
    )
    build_sessions(events, target, march_utc(9)).set_properties(
        description="Sessions, Version 5.8"
    )
    assert (1, 1) in read_session_view_counts(
        refresh_sessions(events, target, march_utc(10), first_load_days=3)
    ).collect()

    sessions_table(target).set_properties(description="Version 5.7")
    table = refresh_sessions(events, target, march_utc(10), first_load_days=3)
    assert_rows_equal(read_session_view_counts(table), [(7, 1), (9, 1)])
    assert spark.catalog.getTable(table.identifier).description == "Version 5.8"


def test_upsert_matches_full_rebuild_and_rewrites_only_changed_partitions(
    spark, target
):
    initial_events = [
        *make_daily_views(1, 4, 6),
        event("add_to_cart", march_utc(2, 10), session=7),
    ]
    late_events = [
        event(
            "page_view",
            march_utc(3, 10),
            session=4,
            loaded_at=march_utc(20).replace(tzinfo=UTC),
        ),
        event("page_view", march_utc(18, 10), session=7),
    ]
    files_before = list_data_files(
        upsert_sessions(make_export_df(spark, *initial_events), target, march_utc(10))
    )
    source = make_export_df(spark, *initial_events, *late_events)
    with stop_after("_swap"):
        upsert_sessions(source, target, march_utc(21))
    for _ in range(2):
        table = upsert_sessions(source, target, march_utc(21))
        assert_rows_equal(
            table.read().drop("last_updated"),
            user_sessions(make_export_df(spark, *initial_events, *late_events)).drop(
                "last_updated"
            ),
        )
    assert_rows_equal(
        table.read().select("ga_session_id", "last_updated"),
        [
            (1, march_utc(10)),
            (6, march_utc(10)),
            (4, march_utc(21)),
            (7, march_utc(21)),
        ],
    )
    assert {name[16:26] for name in files_before & list_data_files(table)} == {
        "2024-03-01",
        "2024-03-06",
    }


def test_upsert_prunes_unchanged_shards_and_old_index_partitions(spark, target):
    def make_page_view(session_day: int, event_day: int, **fields) -> dict:
        return event(
            "page_view",
            march_utc(event_day, 10),
            session=session_day * 86_400,
            **fields,
        )

    shards = write_shards(
        make_export_df(
            spark, make_page_view(1, 1), make_page_view(15, 15), make_page_view(16, 16)
        ),
        target,
    )
    upsert_sessions(read_export(spark, shards.folder), target, march_utc(17))
    corrupt_partition(shards, "20240301")
    corrupt_partition(session_index_table(target), "0")
    shards.append(
        make_export_df(
            spark,
            make_page_view(15, 18),
            make_page_view(16, 16, loaded_at=march_utc(18).replace(tzinfo=UTC)),
        )
    )
    for run_day in (19, 20):
        table = upsert_sessions(
            read_export(spark, shards.folder), target, march_utc(run_day)
        )
        assert_rows_equal(
            read_session_view_counts(table),
            [(86_400, 1), (15 * 86_400, 2), (16 * 86_400, 2)],
        )
    assert session_index_table(target).read({"2"}).count() == 3


def test_upsert_rereads_unchanged_files_if_partially_processed(spark, target):
    late_event = event(
        "page_view", march_utc(1, 10), loaded_at=march_utc(8).replace(tzinfo=UTC)
    )
    events = read_export(
        spark,
        write_shards(
            make_export_df(spark, *make_daily_views(1), late_event), target
        ).folder,
    )
    stored = replay_job(upsert_sessions, events, target, [march_utc(5), march_utc(9)])
    assert_rows_equal(stored.select("session_page_view_count"), [(2,)])


def test_rollup_filters_by_session_keys_before_aggregating(spark, capsys):
    session_keys = make_df(
        spark, "user_pseudo_id string, ga_session_id bigint", [("v", 2)]
    )
    sessions = user_sessions(
        make_export_df(spark, *make_daily_views(1, 2, 2)), march_utc(3), session_keys
    )
    sessions.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Aggregate") < plan.index("LeftSemi")
    assert_rows_equal(
        sessions.select("ga_session_id", "session_page_view_count"), [(2, 2)]
    )


def test_incremental_refresh_prunes_old_table_partitions(spark, target):
    events = make_export_df(spark, *make_daily_views(1, 7, 8))
    for run_day in (8, 9):
        table = refresh_sessions(events, target, march_utc(run_day, 22))
    corrupt_partition(table, "2024-03-01")
    table = refresh_sessions(
        make_export_df(spark, *make_daily_views(1, 7, 8, 10)), target, march_utc(10, 22)
    )
    assert table.partitions() == {
        "2024-03-01",
        "2024-03-07",
        "2024-03-08",
        "2024-03-10",
    }


def test_retention_policy_persists_and_drops_expired_partitions(spark, target):
    events = make_export_df(spark, *make_daily_views(1, 2, 3, 9))
    table = build_sessions(events, target, march_utc(9))
    assert expire_partitions(table, date(2030, 1, 1)) == []
    retained_files = {
        name for name in list_data_files(table) if "03-01" not in name.split("/")[0]
    }

    set_retention(table, 9)
    assert expire_partitions(sessions_table(target), date(2024, 3, 10)) == [
        date(2024, 3, 1)
    ]
    assert list_data_files(table) == retained_files
    with stop_after("_swap"):
        build_sessions(events, target, march_utc(11))
    assert refresh_sessions(events, target, march_utc(11)).partitions() == {
        "2024-03-03",
        "2024-03-09",
    }
    with pytest.raises(ValueError):
        set_retention(table, 0)


def test_session_splits_only_when_inactivity_exceeds_thirty_minutes(spark):
    times = [march_utc(1, 23, 45), march_utc(1, 23, 75), march_utc(1, 23, 105, 1e-6)]
    sessions = inactivity_sessions(
        make_export_df(spark, *[event("scroll", ts, session=None) for ts in times])
    )
    assert_rows_equal(
        sessions.select("session_no", "started_at", "untagged_events"),
        [(1, times[0], 2), (2, times[2], 1)],
    )


def test_funnel_follows_time_order_and_accepts_simultaneous_steps(spark):
    steps = [("b", 0), ("a", 1), ("c", 2), ("b", 4), ("c", 4), ("b", 9)]
    events = make_export_df(
        spark,
        *[event(name, march_utc(1, second=second)) for name, second in steps],
        event("a", march_utc(1), session=2),
    )
    expected = [
        (1, "a", 2, None, None),
        (2, "b", 1, 1, 3.0),
        (3, "c", 1, 0, 0.0),
        (4, "d", 0, 1, None),
    ]
    assert_rows_equal(ordered_funnel(events, ("a", "b", "c", "d")), expected)


def test_cart_is_recovered_by_a_strictly_later_purchase_within_a_week(spark):
    purchases = {
        "same": march_utc(1),
        "edge": march_utc(8),
        "late": march_utc(8, second=1e-6),
    }
    carts = [
        event(name, march_utc(1), visitor)
        for visitor in purchases
        for name in ("page_view", "add_to_cart")
    ]
    events = make_export_df(
        spark,
        *carts,
        *[event("purchase", ts, visitor, None) for visitor, ts in purchases.items()],
    )
    recovered = abandoned_carts(events).select("user_pseudo_id", "recovered_at")
    assert_rows_equal(
        recovered, [("same", None), ("edge", march_utc(8)), ("late", None)]
    )


def test_attribution_lookback_window_is_exactly_thirty_days(spark):
    touchpoints = [
        ("too old", march_utc(1, second=-1)),
        ("first", march_utc(1)),
        ("last", march_utc(20)),
        (None, march_utc(31)),
    ]
    views = [
        event("page_view", ts, session=session_id, medium=medium)
        for session_id, (medium, ts) in enumerate(touchpoints)
    ]
    attributed_revenue = attribute_revenue(
        user_sessions(
            make_export_df(
                spark, *views, event("purchase", march_utc(32), session=3, usd=90.0)
            )
        )
    )
    assert_rows_equal(
        attributed_revenue,
        [
            ("first", 90.0, 0.0, 30.0),
            ("last", 0.0, 90.0, 30.0),
            ("(none)", 0.0, 0.0, 30.0),
        ],
    )


@pytest.mark.parametrize("absurd", [1e18, float("nan"), float("inf")])
def test_extreme_or_non_finite_revenue_does_not_affect_later_attribution(spark, absurd):
    events = make_export_df(
        spark,
        event("page_view", march_utc(1), session=1, medium="early"),
        event("purchase", march_utc(1), session=1, usd=absurd),
        event("page_view", march_utc(2), session=2, medium="later"),
        event("purchase", march_utc(2), session=2, usd=50.0),
    )
    assert_rows_equal(
        attribute_revenue(user_sessions(events)).where("medium = 'later'"),
        [("later", 0.0, 50.0, 25.0)],
    )


def test_channel_removal_effects_are_zero_without_conversions(spark):
    assert_rows_equal(
        channel_removal_effects(
            user_sessions(make_export_df(spark, *make_daily_views(1, 2)))
        ),
        [("(none)", 0.0, 0.0)],
    )
