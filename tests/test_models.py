"""Tests for models and estimates, evaluated on held-out data."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, mode

from clickloom.plans.models.expected_lcp import predict_expected_lcp
from clickloom.plans.models.forecast import forecast_traffic
from clickloom.plans.models.next_page import (
    predict_next_pages,
    query_next_page_prediction,
)
from clickloom.plans.models.propensity import purchase_propensity
from clickloom.plans.models.segments import MEASURES, segment_visitors
from clickloom.plans.pages.navigation import build_link_graph
from clickloom.plans.sessions.reports import daily_traffic_overview
from clickloom.plans.sessions.rollup import user_sessions
from clickloom.plans.visitors.active import query_approx_active_visitors
from clickloom.plans.visitors.automation import (
    detect_automated_traffic,
    query_human_traffic_overview,
    exclude_automated_traffic,
)
from clickloom.plans.vitals.readings import metric_readings
from clickloom.sources.inputs import read_events
from tests.comparing import (
    assert_rows_equal,
    to_records,
    run_statement,
    to_sorted_tuples,
)
from tests.rows import event, make_export_df, march_utc

CUTOFF_DATE = date(2024, 3, 25)


@pytest.fixture(params=["shop_source", "large_shop_source"])
def shop_events(request, spark):
    return read_events(spark, request.getfixturevalue(request.param))


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_propensity_ranks_buyers_higher_and_is_calibrated(spark, large_shop_source):
    events = read_events(spark, large_shop_source)
    scores_df = purchase_propensity(events, date(2024, 3, 18))
    scores_pdf = to_pandas(scores_df)
    n_pos = scores_pdf.purchased.sum()
    n_neg = (~scores_pdf.purchased).sum()
    auc = (
        scores_pdf.score.rank()[scores_pdf.purchased].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.65
    assert scores_pdf.score.mean() == pytest.approx(
        scores_pdf.purchased.mean(), rel=0.3
    )
    assert_rows_equal(
        purchase_propensity(events.repartition(5), date(2024, 3, 18)), scores_df
    )


def test_propensity_does_not_leak_events_after_session_start(spark):
    train = [
        event("page_view", march_utc(1), str(n), medium="mail" if n % 2 else "ads")
        for n in range(40)
    ]
    train += [event("purchase", march_utc(1, 1), str(n)) for n in range(1, 30, 2)]
    holdout = [
        event("page_view", march_utc(26), visitor) for visitor in ("buyer", "browser")
    ]
    holdout += [
        event("purchase", march_utc(26, 1), "buyer", medium="mail"),
        event("page_view", march_utc(26), "reader", medium="mail"),
    ]
    scores = dict(
        to_sorted_tuples(
            purchase_propensity(
                make_export_df(spark, *train, *holdout), CUTOFF_DATE
            ).select("user_pseudo_id", "score")
        )
    )
    assert scores["buyer"] == scores["browser"] < scores["reader"]


def test_expected_lcp_outperforms_median_baseline(shop_events):
    train = to_pandas(
        metric_readings(shop_events, ["LCP"]).where(
            (col("event_date") < CUTOFF_DATE) & (col("value") > 0)
        )
    )
    scored = to_pandas(predict_expected_lcp(shop_events, CUTOFF_DATE))
    model_error, baseline_error = (
        np.log(prediction / scored.lcp_ms).abs().mean()
        for prediction in (scored.expected_ms, train.value.median())
    )
    assert model_error <= 0.85 * baseline_error


def test_expected_lcp_does_not_leak_target_values(spark):
    readings = [
        (1, "a", 1000.0),
        (1, "b", 4000.0),
        (26, "a", 1.0),
        (26, "a", 9e9),
        (26, "a", -5.0),
    ]
    events = [
        event(
            "LCP", march_utc(day), metric_id=str(n), page_type=page, metric_value=value
        )
        for n, (day, page, value) in enumerate(readings)
    ]
    first, second = (
        row["expected_ms"]
        for row in to_records(
            predict_expected_lcp(make_export_df(spark, *events), CUTOFF_DATE)
        )
    )
    assert 1000 < first == second < 2000


def test_segments_have_low_inertia_and_report_centroid_distances(shop_events):
    visitors = to_pandas(segment_visitors(shop_events))
    features = np.log1p(visitors[MEASURES])
    assert set(visitors.segment) == set(range(5))
    assert visitors.groupby(MEASURES).segment.nunique().max() == 1
    assert np.allclose(
        visitors.distance,
        np.linalg.norm(
            features - features.groupby(visitors.segment).transform("mean"), axis=1
        ),
    )
    assert (visitors.distance**2).sum() <= 0.35 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


def test_segments_aggregate_activity_per_visitor(spark):
    events = [
        event("page_view", march_utc(1)),
        event("page_view", march_utc(1)),
        event("purchase", march_utc(2), session=None),
    ]
    assert_rows_equal(
        segment_visitors(
            make_export_df(spark, *events, event("a", march_utc(1), None))
        ),
        [("v", 1, 2, 2, 0, 1, 0, 0.0)],
    )


def test_forecast_is_no_worse_than_seasonal_naive_baseline(shop_events):
    forecast = to_pandas(
        forecast_traffic(shop_events, CUTOFF_DATE).orderBy(
            "device_category", "forecast_date"
        )
    )
    last_week = to_pandas(
        forecast_traffic(shop_events, CUTOFF_DATE - timedelta(7)).orderBy(
            "device_category", "forecast_date"
        )
    )
    model_error, baseline_error = (
        (pred - forecast.actual_views).abs().sum()
        for pred in (forecast.forecast_views, last_week.actual_views)
    )
    assert model_error <= baseline_error


def test_forecast_does_not_leak_data_from_forecast_week(spark, shop_source):
    events = read_events(spark, shop_source)
    history_only_forecast = forecast_traffic(
        events.where("event_date < '20240325'"), CUTOFF_DATE
    )
    assert_rows_equal(
        history_only_forecast,
        forecast_traffic(events, CUTOFF_DATE).withColumn("actual_views", lit(0)),
    )


def test_next_page_hit_rate_is_no_worse_than_frequency_baseline(spark, shop_source):
    events = read_events(spark, shop_source)
    train, test = (
        to_sorted_tuples(build_link_graph(events.where(f"event_date {op} '20240318'")))
        for op in ("<", ">=")
    )
    predictions = to_sorted_tuples(query_next_page_prediction(spark, shop_source))
    assert sorted(row[:2] for row in predictions) == sorted(
        {(link[0], rank) for link in train for rank in (1, 2, 3)}
    )
    model_links = {
        (source, target) for source, _, target in predictions if source != target
    }
    assert len(model_links) == len(predictions)

    links_per_source, baseline_links = Counter(), set()
    for source, target, _ in sorted(train, key=lambda link: (-link[2], link[1])):
        links_per_source[source] += 1
        baseline_links |= {(source, target)} if links_per_source[source] <= 3 else set()
    model_hits, baseline_hits = (
        sum(weight for *link, weight in test if tuple(link) in links)
        for links in (model_links, baseline_links)
    )
    assert model_hits >= baseline_hits > 0


def test_next_page_returns_fewer_predictions_only_with_too_few_candidates(spark):
    events = make_export_df(
        spark,
        *[
            event("page_view", march_utc(1), page_referrer=a, page_location=b)
            for a, b in ("ab", "ba", "bc")
        ],
    )
    assert_rows_equal(
        predict_next_pages(events),
        [("a", 1, "b"), ("a", 2, "c"), ("b", 1, "a"), ("b", 2, "c")],
    )


@pytest.mark.parametrize("folder", ["awkward_source", "large_shop_source"])
def test_active_visitor_estimates_are_within_five_percent(request, spark, folder):
    sf_dir = request.getfixturevalue(folder)
    visits_sql = "SELECT DISTINCT strptime(event_date, '%Y%m%d')::DATE, user_pseudo_id FROM export_events"
    visits = to_sorted_tuples(
        run_statement(f"{visits_sql} WHERE user_pseudo_id IS NOT NULL", sf_dir)
    )
    estimates = to_sorted_tuples(query_approx_active_visitors(spark, sf_dir))
    assert sorted(row[0] for row in estimates) == sorted({day for day, _ in visits})
    for end, *counts in estimates:
        exact = [
            len({visitor for day, visitor in visits if 0 <= (end - day).days < window})
            for window in (1, 7, 28)
        ]
        assert counts == pytest.approx(exact, rel=0.05)


def test_only_shop_kiosk_is_flagged_as_automated(shop_events):
    top_visitor_id = (
        shop_events.where("user_pseudo_id IS NOT NULL")
        .agg(mode("user_pseudo_id"))
        .first()[0]
    )
    flagged = detect_automated_traffic(shop_events).where("is_automated")
    assert_rows_equal(
        flagged.select("user_pseudo_id", "kind"), [(top_visitor_id, "kiosk")]
    )


def test_human_traffic_excludes_only_kiosk_sessions(spark, shop_source):
    sessions = user_sessions(read_events(spark, shop_source))
    human_sessions = sessions.where(
        col("user_pseudo_id") != sessions.agg(mode("user_pseudo_id")).first()[0]
    )
    assert_rows_equal(
        query_human_traffic_overview(spark, shop_source),
        daily_traffic_overview(human_sessions),
    )


def test_distinguishes_each_automation_type_from_highly_active_human(spark):
    rng = random.Random(5)

    def make_browsing_events(visitor: str, hours: range, **fields) -> list[dict]:
        timestamps = [
            march_utc(1, hour, second=rng.uniform(0, 3000))
            for hour in hours
            for _ in range(6)
        ]
        delay_by_event = {"page_view": 0, "LCP": 2}
        return [
            event(name, ts + timedelta(seconds=delay), visitor, ts.day, **fields)
            for ts in timestamps
            for name, delay in delay_by_event.items()
        ]

    events = make_export_df(
        spark,
        *[
            event("page_view", march_utc(1, 0, 5 * n, rng.random()), "monitor", n)
            for n in range(200)
        ],
        *[
            event("page_view", march_utc(1, second=1.3 * n), "robot")
            for n in range(200)
        ],
        *[
            row
            for hour in range(16)
            for row in make_browsing_events(
                "kiosk", range(hour, hour + 1), user_id=f"account {hour}"
            )
        ],
        *make_browsing_events("person", range(0, 600, 20), user_id="own") * 8,
    )
    scores = detect_automated_traffic(events)
    assert_rows_equal(
        scores.select("user_pseudo_id", "kind"),
        [(kind, kind) for kind in ("monitor", "robot", "kiosk", "person")],
    )
    assert_rows_equal(
        exclude_automated_traffic(events, scores),
        events.where("user_pseudo_id = 'person'"),
    )
