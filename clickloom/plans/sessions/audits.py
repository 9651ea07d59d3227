"""Data quality audits for the sessions table (exclusions, id collisions, drift) and gap-based sessionization."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    try_subtract,
    when,
)

from clickloom.events import SESSION_EVENTS, SESSION_KEYS, VITALS, has_event_name
from clickloom.functions.aggregates import sum_or_zero
from clickloom.functions.params import int_param
from clickloom.functions.times import MINUTE, event_date, from_micros
from clickloom.operators.timeline import Timeline, count_before, max_before
from clickloom.plans.replay import RUN_TIMES, replay_job
from clickloom.plans.sessions.rollup import user_sessions
from clickloom.plans.sessions.table import refresh_sessions
from clickloom.sources.inputs import read_events
from clickloom.sources.warehouse import Warehouse


def session_exclusion_report(events: DataFrame) -> DataFrame:
    """Report daily events and revenue included in or excluded from the sessions table, by exclusion reason.

    The outcome is 'no_user' (consent was denied), 'no_session', 'no_page_view' or 'included'.
    """
    visit_days = (
        events.where(has_event_name(*SESSION_EVENTS))
        .groupBy(
            "user_pseudo_id",
            int_param("ga_session_id").alias("ga_session_id"),
            "event_date",
        )
        .agg(
            count("*").alias("event_count"),
            count_if(has_event_name("page_view")).alias("page_views"),
            count_if(has_event_name("purchase")).alias("purchases"),
            sum_or_zero("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
        )
    )
    # Pre-aggregation limits the window to one row per visit and day, regardless of event count.
    outcome = (
        when(col("user_pseudo_id").isNull(), "no_user")
        .when(col("ga_session_id").isNull(), "no_session")
        .when(
            F.sum("page_views").over(Window.partitionBy(*SESSION_KEYS)) == 0,
            "no_page_view",
        )
        .otherwise("included")
    )
    return (
        visit_days.withColumn("outcome", outcome)
        .groupBy(event_date().alias("event_date"), "outcome")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("event_count", "page_views", "purchases", "revenue_usd")
            ]
        )
        .withColumn(
            "event_share",
            col("event_count")
            / F.sum("event_count").over(Window.partitionBy("event_date")),
        )
    )


def find_session_id_collisions(events: DataFrame) -> DataFrame:
    """Find session ids shared by multiple visitors. Grouping by the id alone would merge their sessions."""
    visits = (
        events.where("user_pseudo_id IS NOT NULL")
        .groupBy("user_pseudo_id", int_param("ga_session_id").alias("ga_session_id"))
        .agg(
            F.max(has_event_name("first_visit")).alias("is_new"),
            count_if(has_event_name(*VITALS)).alias("vitals_events"),
        )
        .where("ga_session_id IS NOT NULL")
    )
    return (
        visits.groupBy("ga_session_id")
        .agg(
            count("*").alias("visitors"),
            count_if("is_new").alias("new_visitors"),
            F.sum("vitals_events").alias("vitals_events"),
        )
        .where("visitors >= 2")
        .withColumn(
            "mixes_user_types", expr("new_visitors > 0 AND new_visitors < visitors")
        )
    )


def detect_session_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return sessions that differ between the stored table and a full rebuild: missing, extra, split or stale."""
    compare_columns = (
        "session_start_timestamp",
        "session_end_timestamp",
        "session_page_view_count",
        "session_purchase_count",
    )

    def summarize(sessions: DataFrame, side: str) -> DataFrame:
        return sessions.groupBy(*SESSION_KEYS).agg(
            count("*").alias(f"{side}_rows"),
            F.sum("session_page_view_count").alias(f"{side}_page_views"),
            struct(*[F.min(name).alias(name) for name in compare_columns]).alias(side),
        )

    drift = (
        when(col("stored_rows").isNull(), "missing")
        .when(col("rebuilt_rows").isNull(), "extra")
        .when(col("stored_rows") > 1, "split")
        .when(col("stored") != col("rebuilt"), "stale")
    )
    count_columns = ["stored_rows", "stored_page_views", "rebuilt_page_views"]
    return (
        summarize(stored, "stored")
        .join(summarize(rebuilt, "rebuilt"), SESSION_KEYS, "full")
        .select(*SESSION_KEYS, drift.alias("drift"), *count_columns)
        .where("drift IS NOT NULL")
        .fillna(0, count_columns)
    )


def inactivity_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize each visitor's events on inactivity gaps longer than `gap_minutes`, regardless of session id."""
    gap_micros = gap_minutes * MINUTE
    # Events in one gap-sized time bucket always share a session, so they can be aggregated before sorting.
    activity_spans = (
        events.where("user_pseudo_id IS NOT NULL")
        .groupBy(
            "user_pseudo_id",
            int_param("ga_session_id").alias("ga_session_id"),
            expr(
                f"try_subtract(event_timestamp, pmod(event_timestamp, {gap_micros}))"
            ).alias("block"),
        )
        .agg(
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
            count("*").alias("event_count"),
            count_if(has_event_name("page_view")).alias("page_views"),
        )
    )
    is_new_session = coalesce(
        try_subtract("first_at", "active_until") > gap_micros, lit(True)
    )
    sessionized = (
        Timeline.of(activity_spans, ["user_pseudo_id"], ["first_at", "ga_session_id"])
        .add(active_until=max_before(col("last_at")))
        .add(earlier_sessions=count_before(is_new_session))
        .rows.withColumn(
            "session_no", col("earlier_sessions") + is_new_session.cast("long")
        )
    )
    return sessionized.groupBy("user_pseudo_id", "session_no").agg(
        from_micros(F.min("first_at")).alias("started_at"),
        from_micros(F.max("last_at")).alias("ended_at"),
        F.sum("event_count").alias("event_count"),
        F.sum("page_views").alias("page_views"),
        count_distinct("ga_session_id").alias("tagged_ids"),
        F.sum(
            when(col("ga_session_id").isNull(), col("event_count")).otherwise(0)
        ).alias("untagged_events"),
    )


def query_session_exclusion_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the events and revenue excluded from the sessions table."""
    return session_exclusion_report(read_events(spark, sf_dir))


def query_session_id_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return session ids shared by multiple visitors."""
    return find_session_id_collisions(read_events(spark, sf_dir))


def query_session_refresh_drift(
    spark: SparkSession,
    sf_dir: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    target: Warehouse | None = None,
) -> DataFrame:
    """Return sessions that differ between the incrementally refreshed table and a full rebuild."""
    target = target or Warehouse.scratch(spark)
    events = read_events(spark, sf_dir)
    return detect_session_drift(
        replay_job(refresh_sessions, events, target, run_times), user_sessions(events)
    )


def query_inactivity_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize events using a 30-minute inactivity timeout."""
    return inactivity_sessions(read_events(spark, sf_dir))
