"""Detect bots, uptime monitors and shared kiosks so that reports can exclude them.

There is no labeled training data, so each kind of automated traffic is scored with heuristics:

- a kiosk signs in to many accounts, has multi-day sessions, or is active for most of the day;
- a monitor loads pages over many hours, always at the same second of the minute;
- a robot has a very high page view rate, or loads many pages with no paint or interaction events.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    grouping,
    hypot,
    least,
    lit,
    pmod,
    sin,
    try_divide,
    when,
    zeroifnull,
)

from clickloom.events import has_event_name
from clickloom.functions.params import int_param
from clickloom.functions.times import HOUR, MINUTE
from clickloom.functions.values import non_empty
from clickloom.operators.joins import size_aware_join, estimate_hash_table_bytes
from clickloom.plans.sessions.reports import daily_traffic_overview
from clickloom.plans.sessions.rollup import user_sessions
from clickloom.scratch import materialize
from clickloom.sources.inputs import read_events

AUTOMATION_THRESHOLD = 0.5

# (lower, upper) bounds per signal: normal at or below the lower bound, conclusive at or above the upper bound.
SIGNAL_RANGES = {
    "accounts": (4, 12),
    "longest_session_hours": (12, 48),
    "hours_per_day": (6, 14),
    "active_hours": (3, 12),
    "page_views": (10, 40),
    "clock_regularity": (0.5, 0.9),
    "peak_views_per_minute": (12, 40),
    "bare_share": (0.9, 1.0),
}


def visitor_signals(events: DataFrame) -> DataFrame:
    """Compute the signals in `SIGNAL_RANGES` for each visitor. Duplicate events are counted once."""
    active_hours, active_days = (
        count_distinct(expr(f"minute DIV {minutes}")) for minutes in (60, 24 * 60)
    )
    # Mean resultant length: 1 if all views fall on the same second of the minute, near 0 if they are evenly spread.
    regularity = try_divide(hypot(F.sum("cosines"), F.sum("sines")), F.sum("views"))
    partial_aggs = _aggregate_by_minute_and_account(
        _aggregate_by_timestamp_and_session(events.where("user_pseudo_id IS NOT NULL"))
    )
    return partial_aggs.groupBy("user_pseudo_id").agg(
        F.sum("views").alias("page_views"),
        active_hours.alias("active_hours"),
        zeroifnull(try_divide(active_hours, active_days)).alias("hours_per_day"),
        F.max("views").alias("peak_views_per_minute"),
        zeroifnull(regularity).alias("clock_regularity"),
        (F.sum("bare_instants") / F.sum("instants")).alias("bare_share"),
        count("account").alias("accounts"),
        zeroifnull(F.max("session_hours")).alias("longest_session_hours"),
    )


def _aggregate_by_timestamp_and_session(events: DataFrame) -> DataFrame:
    """Aggregate by (visitor, timestamp) and (visitor, session, account) in one scan; `is_stint` marks the latter."""
    projected = events.select(
        "user_pseudo_id",
        "event_name",
        "event_timestamp",
        col("event_timestamp").alias("at"),
        int_param("ga_session_id").alias("session"),
        non_empty(col("user_id")).alias("account"),
    )
    grouping_sets = [["user_pseudo_id", "at"], ["user_pseudo_id", "session", "account"]]
    return projected.groupingSets(
        grouping_sets, "user_pseudo_id", "at", "session", "account"
    ).agg(
        (grouping("at") == 1).alias("is_stint"),
        F.max(has_event_name("page_view")).alias("is_view"),
        F.min(has_event_name("page_view", "session_start", "first_visit")).alias(
            "is_bare"
        ),
        (F.max("event_timestamp") / HOUR - F.min("event_timestamp") / HOUR).alias(
            "hours"
        ),
    )


def _aggregate_by_minute_and_account(partial_aggs: DataFrame) -> DataFrame:
    """Roll up each visitor's timestamp-level rows by `minute` and session-level rows by `account`."""
    is_timestamp_row = ~col("is_stint")
    is_view = is_timestamp_row & col("is_view")
    phase = pmod("at", lit(MINUTE)) * (2 * math.pi / MINUTE)
    return partial_aggs.groupBy(
        "user_pseudo_id", expr(f"at DIV {MINUTE}").alias("minute"), "account"
    ).agg(
        count_if(is_timestamp_row).alias("instants"),
        count_if(is_timestamp_row & col("is_bare")).alias("bare_instants"),
        count_if(is_view).alias("views"),
        F.sum(when(is_view, cos(phase))).alias("cosines"),
        F.sum(when(is_view, sin(phase))).alias("sines"),
        F.max(when(col("session").isNotNull(), col("hours"))).alias("session_hours"),
    )


def _normalize_signal(signal: str) -> Column:
    lower, upper = SIGNAL_RANGES[signal]
    return least(greatest((col(signal) - lower) / (upper - lower), lit(0.0)), lit(1.0))


def _noisy_or(*scores: Column) -> Column:
    return 1 - math.prod(1 - score for score in scores)


def detect_automated_traffic(events: DataFrame) -> DataFrame:
    """Return each visitor's automation `score` (0 to 1), predicted `kind`, and the underlying signals."""
    signals = visitor_signals(events)
    volume_weight = _normalize_signal("page_views")
    long_session_score = _normalize_signal("longest_session_hours") * _normalize_signal(
        "active_hours"
    )
    scores = {
        "monitor": _normalize_signal("clock_regularity")
        * _normalize_signal("active_hours")
        * volume_weight,
        "robot": _noisy_or(
            _normalize_signal("peak_views_per_minute"),
            _normalize_signal("bare_share") * volume_weight,
        ),
        "kiosk": _noisy_or(
            _normalize_signal("accounts"),
            _normalize_signal("hours_per_day"),
            long_session_score,
        ),
    }
    score = greatest(*scores.values())
    kind = coalesce(
        *[when(value >= AUTOMATION_THRESHOLD, name) for name, value in scores.items()],
        lit("person"),
    )
    return signals.select(
        "user_pseudo_id",
        score.alias("score"),
        (score >= AUTOMATION_THRESHOLD).alias("is_automated"),
        kind.alias("kind"),
        *SIGNAL_RANGES,
    )


def exclude_automated_traffic(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out the events, sessions or readings of visitors flagged in `scores`, preserving the input schema."""
    flagged = materialize(scores.where("is_automated").select("user_pseudo_id"))
    filtered = size_aware_join(
        df,
        flagged,
        estimate_hash_table_bytes(flagged, "user_pseudo_id"),
        ["user_pseudo_id"],
        "left_anti",
    )
    return filtered.select(*df.columns)


def query_automated_traffic_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each visitor for bot, uptime monitor or kiosk behavior."""
    return detect_automated_traffic(read_events(spark, sf_dir))


def query_human_traffic_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily traffic overview, excluding bots, uptime monitors and kiosks."""
    events = read_events(spark, sf_dir)
    return daily_traffic_overview(
        exclude_automated_traffic(
            user_sessions(events), detect_automated_traffic(events)
        )
    )
