"""Metric readings, the input grain of the vitals reports.

A browser reports the same metric instance several times as its value grows, and the export contains duplicate
rows. A reading aggregates all events with the same event name, metric id and session id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from clickloom.events import VITALS, has_event_name
from clickloom.functions.aggregates import AggregateSpec, aggregate_by_keys
from clickloom.functions.params import int_param, number_param, string_param
from clickloom.functions.times import event_date, from_micros
from clickloom.functions.values import finite_or_null

# Metrics that the summary tables show in seconds; the others stay in milliseconds, or have no unit.
METRICS_IN_SECONDS = ("LCP", "TTFB", "FCP")

# Display labels for browser-reported ratings; 'ni' is the legacy spelling.
RATING_LABELS = {
    "good": "Good",
    "ni": "Needs Improvement",
    "needs-improvement": "Needs Improvement",
    "poor": "Poor",
}


def metric_value() -> Column:
    """Return the event's raw metric value, or null if it is missing or non-finite."""
    return finite_or_null(number_param("metric_value"))


def to_report_units(metric_name: Column, value: Column) -> Column:
    """Convert a metric value to the units used in the summary tables."""
    return when(metric_name.isin(*METRICS_IN_SECONDS), value / 1000).otherwise(value)


def metric_status(rating: Column) -> Column:
    """Map a rating to its display label; unknown ratings pass through unchanged."""
    return coalesce(
        *[when(rating == name, label) for name, label in RATING_LABELS.items()], rating
    )


def concat_target_selector(prefix: Column, suffix: Column) -> Column:
    """Concatenate an element selector that was split at the 100-character parameter limit."""
    return concat(prefix, coalesce(suffix, lit("")))


def event_target() -> Column:
    """Return the selector of the element that the event is attributed to."""
    return concat_target_selector(
        string_param("debug_target"), string_param("debug_target2")
    )


def metric_readings(
    events: DataFrame, metrics: Sequence[str] = VITALS, **extra_aggs: AggregateSpec
) -> DataFrame:
    """Aggregate events to one row per reading, keeping only readings with both ids and a finite value.

    Each row has `ga_session_id`, `metric_id`, `metric_name`, the maximum `value`, the latest `event_date` and
    `measured_at`, and any `extra_aggs`, which may reference the event-level `value`.
    """
    keys = {
        "ga_session_id": int_param("ga_session_id"),
        "metric_id": string_param("metric_id"),
        "metric_name": col("event_name"),
    }
    # Filter out null ids after aggregating to avoid extracting them twice per event.
    readings = aggregate_by_keys(
        events.where(has_event_name(*metrics)),
        keys,
        inputs={"at": col("event_timestamp")},
        usable_events=expr("count(ga_session_id, metric_id, value)"),
        value=(F.max, metric_value()),
        event_date=(F.max, event_date()),
        measured_at=from_micros(F.max("at")),
        **extra_aggs,
    )
    return readings.where("usable_events > 0").drop("usable_events")
