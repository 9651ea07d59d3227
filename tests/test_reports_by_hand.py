"""Tests for reports on small inputs, with expected results calculated by hand from the business rules."""

from datetime import date

import pytest

from clickloom.registry import named_queries
from tests.comparing import assert_rows_equal
from tests.rows import event, march_utc, write_source


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, *events: named_queries()[name](
        spark, write_source(tmp_path, export_events=list(events))
    )


def test_cohort_is_assigned_by_first_visit_week(report):
    retention = report(
        "cohort_retention",
        # March 4 and March 18 are Mondays.
        event("page_view", march_utc(3), "a", 1, usd=999.0),
        *[event(name, march_utc(4), "a", 2) for name in ("first_visit", "page_view")],
        *[
            event(name, march_utc(10), "b", 1, usd=5.0)
            for name in ("first_visit", "page_view")
        ],
        *[event("page_view", march_utc(day), "a", day, usd=7.0) for day in (18, 24)],
        event("page_view", march_utc(5), "never new"),
        event("first_visit", march_utc(5), "no page view"),
    )
    assert_rows_equal(
        retention,
        [
            (date(2024, 3, 4), 0, 2, 2, 1.0, 10.0),
            (date(2024, 3, 4), 2, 2, 1, 0.5, 14.0),
        ],
    )


def test_orders_are_deduplicated_using_earliest_date_and_max_amount(report):
    revenue = report(
        "transaction_revenue",
        event(
            "purchase", march_utc(1), "a", usd=10.0, transaction_id="t", currency="USD"
        ),
        event(
            "purchase", march_utc(2), "b", usd=30.0, transaction_id="t", currency="AUD"
        ),
        *[
            event(
                "purchase",
                march_utc(1),
                None,
                None,
                usd=4.0,
                transaction_id=txn_id,
                currency="AUD",
            )
            for txn_id in ("", None)
        ],
        event("purchase", march_utc(1, 1), None, None, currency="AUD"),
        event("purchase", march_utc(2)),
    )
    expected = [
        (date(2024, 3, 1), "AUD", 3, 2, 34.0, 34.0, 17.0),
        (date(2024, 3, 2), None, 1, 0, 0.0, 0.0, None),
    ]
    assert_rows_equal(revenue, expected)


def test_conversion_impact_counts_errors_from_checkout_start_to_purchase_inclusive(
    report,
):
    visits = {
        "hit at the purchase": [
            ("begin_checkout", 1),
            ("js", 3),
            ("purchase", 3),
            ("late", 4),
            ("purchase", 5),
        ],
        "hit at the start": [
            ("purchase", 0),
            ("early", 0),
            ("begin_checkout", 1),
            ("js", 1),
            ("js", 2),
            (None, 9),
        ],
        "untroubled": [("begin_checkout", 1), ("purchase", 1)],
        "no checkout": [("js", 1), ("purchase", 2)],
    }
    events = [
        event(
            step if step in ("begin_checkout", "purchase") else "exception",
            march_utc(1, hour),
            visitor,
            error_type=step,
        )
        for visitor, steps in visits.items()
        for step, hour in steps
    ]
    expected = [("js", 2, 1, 1, 1, 0.5, 1.0), (None, 1, 0, 2, 2, 0.0, 1.0)]
    assert_rows_equal(report("error_conversion_impact", *events), expected)


def test_journey_ends_at_first_purchase_and_collapses_consecutive_duplicates(report):
    views = {
        "a": [(1, "home"), (2, "home"), (5, "cart"), (6, "thanks")],
        "b": [(1, "home"), (2, "cart")],
        "c": [(1, "home"), (1, "cart")],
        "d": [(1, 404), (2, None)],
        "too late": [(6, "home")],
    }
    events = [
        event("page_view", march_utc(1, hour), visitor, page_type=page)
        for visitor in views
        for hour, page in views[visitor]
    ]
    events += [
        event("purchase", march_utc(1, hour), visitor)
        for visitor in views
        for hour in (5, 7)
    ]
    journeys = report(
        "top_purchase_journeys",
        *events,
        event("page_view", march_utc(1), "no purchase"),
    )
    assert_rows_equal(
        journeys,
        [
            (1, "home > cart", 2, 0.5),
            (2, "404 > (not set)", 1, 0.25),
            (3, "cart > home", 1, 0.25),
        ],
    )


def test_rolling_p75_uses_28_day_window(report):
    readings = [
        (1, "a", 40.0),
        (1, "b", 30),
        (1, "c", 5.0),
        (28, "c", 20.0),
        (28, "d", 10.0),
        (29, "e", 1.0),
    ]
    events = [
        event("LCP", march_utc(day), metric_id=metric_id, metric_value=value)
        for day, metric_id, value in readings
    ]
    windows = report(
        "vitals_rolling_p75",
        *events,
        event("LCP", march_utc(2), metric_id="f", metric_value=float("inf")),
    )
    expected = [(1, 2, 40.0), (28, 4, 30.0), (29, 3, 20.0)]
    assert_rows_equal(
        windows,
        [("LCP", None, date(2024, 3, day), count, p75) for day, count, p75 in expected],
    )


def test_worst_elements_use_target_from_event_supplying_metric_value(report):
    def make_cls_event(
        metric_id: str,
        value: float,
        rating: str,
        target: str,
        suffix: str | None = None,
    ) -> dict:
        params = {
            "metric_value": value,
            "metric_rating": rating,
            "debug_target": target,
            "debug_target2": suffix,
        }
        return event("CLS", march_utc(1), metric_id=metric_id, **params)

    elements = report(
        "vitals_worst_elements",
        *[
            make_cls_event("1", 0.3, "poor", "#ad"),
            make_cls_event("1", 0.4, "good", "#hero"),
        ],
        *[
            make_cls_event("2", 0.2, "ni", "#he", "ro"),
            make_cls_event("3", 0.9, "good", "#hero"),
        ],
        *[
            make_cls_event("4", 0.2, "needs-improvement", "#b"),
            make_cls_event("5", 0.5, "poor", "#B"),
        ],
        *[
            make_cls_event("6", 0.0, "good", "#calm"),
            make_cls_event("7", 1.0, "poor", "(not set)"),
            make_cls_event("8", 1.0, "poor", ""),
        ],
    )
    expected = [(1, "#hero", 2, 3, 0.9), (2, "#B", 1, 1, 0.5), (3, "#b", 1, 1, 0.2)]
    assert_rows_equal(elements, [("CLS", None, *row) for row in expected])


def test_coverage_counts_visits_with_page_view_and_valid_metric_value(report):
    coverage = report(
        "vitals_tag_coverage",
        *[
            event(
                "page_view",
                march_utc(1),
                visitor,
                device={"web_info": {"browser": "B"}},
            )
            for visitor in "abcd"
        ],
        *[
            event("LCP", march_utc(1), visitor, metric_value=900)
            for visitor in ("a", "a", "no page view")
        ],
        event("LCP", march_utc(1), "b", metric_value=float("nan")),
        *[event("CLS", march_utc(1), visitor, metric_value=0.0) for visitor in "ab"],
    )
    visits_by_metric = {"LCP": 1, "CLS": 2, "FID": 0, "TTFB": 0, "FCP": 0, "INP": 0}
    assert_rows_equal(
        coverage,
        [
            ("B", metric, 4, visits, visits / 4)
            for metric, visits in visits_by_metric.items()
        ],
    )


def test_ttfb_null_check_sorts_browsers_by_null_count_descending(report):
    null_counts = {"a": 2, "b": 5, None: 1, "d": 3}
    events = [
        event("TTFB", march_utc(1), device={"browser": name})
        for name in null_counts
        for _ in range(null_counts[name])
    ]
    events += [
        event("TTFB", march_utc(1), device={"browser": "d"}, metric_value=value)
        for value in (7, 7.5)
    ]
    actual = [
        (row.browser, row.page_views)
        for row in report("ttfb_null_check", *events).collect()
    ]
    assert actual == [("b", 5), ("d", 4), ("a", 2), (None, 1)]
