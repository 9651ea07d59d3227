import math
from datetime import date

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import length, trunc

from clickloom.plans.vitals.capture import vitals_data_layer_records
from clickloom.plans.vitals.readings import metric_readings
from clickloom.plans.vitals.reports import vitals_weekly_regressions
from clickloom.plans.vitals.sketches import (
    percentiles_between,
    store_daily_sketches,
    weekly_percentiles,
)
from clickloom.plans.vitals.summary import (
    build_web_vitals_summary,
    session_vitals_nested,
    web_vitals_by_visitor_session,
    web_vitals_summary,
)
from clickloom.plans.vitals.ttfb import ttfb_distribution, ttfb_null_check
from clickloom.sources.inputs import read_events
from tests.comparing import assert_rows_equal, to_records
from tests.rows import event, make_export_df, make_input_df, march_utc
from tests.stopping import list_data_files, get_table_path


def test_visitors_sharing_a_session_id_are_merged_only_in_the_summary(spark):
    events = make_export_df(
        spark,
        event("first_visit", march_utc(1), "new"),
        event("purchase", march_utc(2), "new", usd=10.0),
        event("LCP", march_utc(3), "new", metric_id="a", metric_value=2500),
        event(
            "CLS",
            march_utc(3),
            "old",
            metric_id="b",
            metric_value=0.1,
            session_engaged="1",
        ),
    )
    columns = ["metric_value", "user_type", "session_engagement", "session_revenue"]
    expected_summary = [
        (2.5, "New user", "Engaged", None),
        (0.1, "New user", "Engaged", None),
    ]
    expected_by_visitor = [
        (2.5, "New user", "Not engaged", 10.0),
        (0.1, "Returning user", "Engaged", None),
    ]
    assert_rows_equal(
        web_vitals_summary(events, march_utc(4)).select(columns), expected_summary
    )
    assert_rows_equal(
        web_vitals_by_visitor_session(events).select(columns), expected_by_visitor
    )


def test_summary_rates_the_max_value_and_concatenates_debug_target_parts(spark):
    events = make_export_df(
        spark,
        event(
            "INP",
            march_utc(1),
            metric_id="a",
            metric_value=600,
            metric_rating="ni",
            debug_target="div",
            debug_target2=">p",
        ),
        event(
            "INP",
            march_utc(2),
            metric_id="a",
            metric_value=50.5,
            metric_rating="poor",
            debug_target="a",
            page_location="?q",
        ),
    )
    summary = web_vitals_summary(events, march_utc(4)).select(
        "metric_value", "metric_status", "debug_target", "page_path"
    )
    assert_rows_equal(summary, [(600.0, "Needs Improvement", "div>p", None)])


def test_vitals_table_is_partitioned_by_utc_day_and_sorted_by_metric(spark, target):
    names = ["TTFB", "CLS", "LCP"] * 5
    events = [
        event(name, march_utc(1, 23), session=session_id, metric_id="a")
        for session_id, name in enumerate(names)
    ]
    table = build_web_vitals_summary(
        make_export_df(spark, *events), target, march_utc(4)
    )
    (file,) = list_data_files(table)
    assert file.startswith("event_day=2024-03-01/")
    assert pq.ParquetFile(get_table_path(table) / file).read()[
        "metric_name"
    ].to_pylist() == sorted(names)


def test_ttfb_reports_read_only_the_double_value_field(spark):
    events = make_export_df(
        spark,
        *[
            event("TTFB", march_utc(1), metric_value=value)
            for value in (199.9, -50.0, 99.9, 250, None, math.nan)
        ],
    )
    histogram = [tuple(row) for row in ttfb_distribution(events).collect()]
    assert repr(histogram) == "[(0.0, 100.0, 2), (100.0, 200.0, 1)]"
    assert_rows_equal(ttfb_null_check(events), [(None, None, None, 2)])


def test_data_layer_rounds_half_up_and_scales_cls_by_1000(spark):
    cases = [
        ("CLS", 0.0125, 13),
        ("LCP", -2.5, -2),
        ("LCP", 0.49999999999999994, 0),
        ("LCP", 2.0**63, None),
    ]
    rows = [
        {"report_id": n, "metric_name": name, "metric_value": value}
        for n, (name, value, _) in enumerate(cases)
    ]
    rounded = vitals_data_layer_records(
        make_input_df(spark, "vitals_reports", rows * 2)
    )
    assert_rows_equal(
        rounded.select(
            "measurement.name", "measurement.value", "measurement.value_rounded"
        ),
        cases,
    )


def test_regression_requires_two_consecutive_weeks_with_enough_samples(spark):
    weeks = {
        4: (20, 100.0),
        11: (20, 125.0),
        18: (20, 157.0),
        25: (19, 999.0),
        39: (20, 9999.0),
    }
    events = [
        event("LCP", march_utc(day), session=day, metric_id=str(i), metric_value=value)
        for day, (count, value) in weeks.items()
        for i in range(count)
    ]
    regressions = vitals_weekly_regressions(make_export_df(spark, *events)).where(
        "regressed"
    )
    assert_rows_equal(
        regressions.select("week_start", "previous_p75"), [(date(2024, 3, 18), 125.0)]
    )


def test_paginated_session_readings_match_unpaginated_readings(
    spark, awkward_source, hot_keys
):
    events = read_events(spark, awkward_source)
    pages = to_records(session_vitals_nested(events, page_size=7).orderBy("page_no"))
    assert max(page["reading_count"] for page in pages) == 7
    for session in to_records(session_vitals_nested(events)):
        paginated_readings = [
            page["readings"]
            for page in pages
            if page["ga_session_id"] == session["ga_session_id"]
        ]
        assert sum(paginated_readings, []) == session["readings"]


def test_sketch_rank_error_is_within_one_percentile(spark, large_shop_source, target):
    events = read_events(spark, large_shop_source)
    readings = (
        metric_readings(events)
        .withColumn("week_start", trunc("event_date", "week"))
        .toArrow()
        .to_pandas()
    )
    sketches = store_daily_sketches(events, target).read()
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 50_000

    estimates = to_records(weekly_percentiles(sketches))
    assert len(estimates) == readings.groupby(["metric_name", "week_start"]).ngroups + 6
    range_estimates = percentiles_between(sketches, date(2024, 3, 4), date(2024, 3, 10))
    for row in estimates + [
        row | {"week_start": date(2024, 3, 4)} for row in to_records(range_estimates)
    ]:
        metric_rows = readings[readings.metric_name == row["metric_name"]]
        values = (
            metric_rows[metric_rows.week_start == row["week_start"]]
            if row["week_start"]
            else metric_rows
        ).value
        assert row["readings"] == len(values)
        for percentile in (50, 75, 95):
            low, high = np.percentile(
                values, [percentile - 1, percentile + 1], method="inverted_cdf"
            )
            assert low <= row[f"p{percentile}"] <= high
