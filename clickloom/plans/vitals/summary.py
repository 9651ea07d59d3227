"""Web vitals tables that enrich each metric reading with session attributes."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from clickloom.events import SESSION_KEYS, VITALS, has_event_name, select_session_events
from clickloom.functions.aggregates import earliest, aggregate_by_keys
from clickloom.functions.params import (
    int_param,
    is_engaged,
    number_param,
    string_param,
    text_param,
)
from clickloom.functions.times import as_utc, event_date, from_micros, from_millis
from clickloom.functions.urls import extract_path
from clickloom.operators.joins import HotKeys, union_all, with_group_totals
from clickloom.operators.timeline import SLICE_COLUMN, Timeline, count_before
from clickloom.plans.event_tables import EVENT_DAY, with_event_day
from clickloom.plans.vitals.readings import (
    to_report_units,
    metric_readings,
    metric_status,
    metric_value,
    concat_target_selector,
)
from clickloom.sources.inputs import read_events
from clickloom.sources.warehouse import Table, Warehouse

# Non-metric events used to determine whether a session's visitor is new, engaged or made a purchase.
CONTEXT_EVENTS = ("first_visit", "purchase")
_SESSION_KEY = ["ga_session_id"]


def _session_labels() -> list[Column]:
    return [
        when(col("is_new"), "New user").otherwise("Returning user").alias("user_type"),
        when(col("any_engaged"), "Engaged")
        .otherwise("Not engaged")
        .alias("session_engagement"),
    ]


def _metric_groups(events: DataFrame, by_session: bool) -> DataFrame:
    """Aggregate events by session ID and metric ID, taking the metric name from the earliest event.

    If `by_session` is set, repartition by session ID first so that each ID is processed by a single task.
    """
    dimensions = {
        **{field: col(f"geo.{field}") for field in ("country", "continent", "region")},
        **{
            f"traffic_{field}": col(f"traffic_source.{field}")
            for field in ("medium", "name", "source")
        },
        **{key: int_param(key) for key in ("call_sequence", "width", "height")},
        **{
            key: string_param(key) for key in ("effective_connection_type", "save_data")
        },
        "device_category": col("device.category"),
        "device_os": col("device.operating_system"),
        "device_browser": col("device.web_info.browser"),
        "user_pseudo_id": col("user_pseudo_id"),
        "page_type": text_param("page_type"),
    }
    input_columns = {
        "event_name": col("event_name"),
        "at": col("event_timestamp"),
        "call_millis": int_param("call_timestamp"),
        "page_millis": number_param("page_timestamp"),
        "rating": string_param("metric_rating"),
        "location": string_param("page_location"),
        "head": string_param("debug_target"),
        "rest": string_param("debug_target2"),
    }
    location = col("location")
    return aggregate_by_keys(
        events,
        {
            "ga_session_id": int_param("ga_session_id"),
            "metric_id": string_param("metric_id"),
        },
        input_columns,
        choose=lambda df: df.repartition(*_SESSION_KEY) if by_session else df,
        metric_name=earliest("event_name"),
        event_timestamp=from_micros(F.max("at")),
        event_date=(F.max, event_date()),
        value=(F.max, number_param("metric_value")),
        metric_rating=F.max(when(col("rating").isNotNull(), struct("value", "rating")))[
            "rating"
        ],
        engaged=(F.max, is_engaged()),
        session_revenue=(F.sum, col("ecommerce.purchase_revenue")),
        call_timestamp=F.min(from_millis(col("call_millis"))),
        page_timestamp=F.min(from_millis(col("page_millis"))),
        page_location=coalesce(
            F.min(when(extract_path(location).isNotNull(), location)), F.min(location)
        ),
        debug_target=coalesce(
            F.min(concat("head", "rest")),
            concat_target_selector(F.min("head"), F.min("rest")),
        ),
        **{name: (F.min, column) for name, column in dimensions.items()},
    )


def _metric_groups_with_session_flags(events: DataFrame) -> DataFrame:
    """Return the metric groups with the session-level flags `is_new` and `any_engaged`.

    Most readings are a single event, so map-side aggregation saves little. Instead, one shuffle by session ID
    serves both the groups and their flags. Only hot keys are pre-aggregated and distributed across tasks. That
    requires an extra scan, so it is limited to IDs with at least a quarter of the average event count per core.
    """
    relevant_events = events.where(has_event_name(*VITALS, *CONTEXT_EVENTS))
    session_events = relevant_events.withColumn(
        "ga_session_id", int_param("ga_session_id")
    ).where("ga_session_id IS NOT NULL")
    session_flags = {
        "is_new": F.max(col("metric_name") == "first_visit"),
        "any_engaged": F.max("engaged"),
    }
    events_per_core = (
        relevant_events.count() // events.sparkSession.sparkContext.defaultParallelism
    )
    hot_keys = HotKeys.find(session_events, _SESSION_KEY, min_rows=events_per_core // 4)
    non_skewed_groups = _metric_groups(
        session_events.where(~hot_keys.contain(_SESSION_KEY)), by_session=True
    )
    result_dfs = [
        with_group_totals(non_skewed_groups, _SESSION_KEY, HotKeys(), **session_flags)
    ]
    if hot_keys:
        skewed_groups = _metric_groups(
            session_events.where(hot_keys.contain(_SESSION_KEY)), by_session=False
        )
        result_dfs.append(
            with_group_totals(skewed_groups, _SESSION_KEY, hot_keys, **session_flags)
        )
    return union_all(result_dfs)


def web_vitals_summary(events: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row per session ID and metric ID, with page, device, geo and session attributes.

    Uses the maximum reported value and its rating. Other attributes that differ between a reading's events resolve
    to their minimum. Sessions are keyed by ID alone, so visitors who share an ID also share its labels, and revenue
    is not propagated from purchase events to readings. `web_vitals_by_visitor_session` has neither limitation.
    """
    metric_groups = _metric_groups_with_session_flags(events)
    return metric_groups.where(~col("metric_name").isin(*CONTEXT_EVENTS)).select(
        lit(as_utc(run_time)).alias("last_updated"),
        "ga_session_id",
        *_session_labels(),
        "country",
        "call_timestamp",
        "call_sequence",
        "page_timestamp",
        "device_category",
        "device_os",
        "traffic_medium",
        "traffic_name",
        "traffic_source",
        extract_path(col("page_location")).alias("page_path"),
        "debug_target",
        "event_timestamp",
        "event_date",
        "metric_id",
        to_report_units(col("metric_name"), col("value")).alias("metric_value"),
        "user_pseudo_id",
        "session_revenue",
        "metric_rating",
        "page_location",
        "page_type",
        "continent",
        "region",
        "device_browser",
        "effective_connection_type",
        "save_data",
        "width",
        "height",
        "metric_name",
        metric_status(col("metric_rating")).alias("metric_status"),
    )


def vitals_table(target: Warehouse) -> Table:
    """Return the vitals table. Files are sorted by metric so that single-metric queries can skip row groups."""
    return target.table(
        "web_vitals_summary", partition_by=EVENT_DAY, cluster_by=["metric_name"]
    )


def build_web_vitals_summary(
    source: DataFrame, target: Warehouse, run_time: datetime
) -> Table:
    """Create or replace the vitals table from all of `source`."""
    table = vitals_table(target)
    table.overwrite(
        with_event_day(web_vitals_summary(source, run_time)),
        run_time=as_utc(run_time).isoformat(),
    )
    return table


def web_vitals_by_visitor_session(events: DataFrame) -> DataFrame:
    """Return one row per reading, with session labels and revenue computed per visitor and session."""
    session_events = select_session_events(
        events,
        (*VITALS, *CONTEXT_EVENTS),
        metric_id=when(has_event_name(*VITALS), string_param("metric_id")),
        value=metric_value(),
        engaged=is_engaged(),
        revenue=col("ecommerce.purchase_revenue"),
    )
    metric_groups = session_events.groupBy(
        *SESSION_KEYS, "event_name", "metric_id"
    ).agg(
        *[F.max(name).alias(name) for name in ("value", "at", "engaged")],
        F.sum("revenue").alias("revenue"),
    )
    enriched_groups = with_group_totals(
        metric_groups,
        SESSION_KEYS,
        is_new=F.max(has_event_name("first_visit")),
        any_engaged=F.max("engaged"),
        session_revenue=F.sum("revenue"),
    )
    return enriched_groups.where("metric_id IS NOT NULL").select(
        *SESSION_KEYS,
        col("event_name").alias("metric_name"),
        "metric_id",
        to_report_units(col("event_name"), col("value")).alias("metric_value"),
        from_micros(col("at")).alias("event_timestamp"),
        *_session_labels(),
        "session_revenue",
    )


def session_vitals_nested(events: DataFrame, page_size: int | None = None) -> DataFrame:
    """Collect each session ID's readings into a time-ordered array for drill-down views.

    Each output row must fit in a single task. If a session ID can have millions of readings, set `page_size` to
    paginate its array across multiple rows, numbered by `page_no`, so that no task holds more than a slice of it.
    """
    readings = metric_readings(events).withColumn(
        "at", coalesce(unix_micros("measured_at"), lit(-(2**63)))
    )
    timeline = Timeline.of(
        readings.drop("event_date"),
        ["ga_session_id"],
        ["at", "metric_name", "metric_id"],
    )
    if page_size:
        indexed_readings = timeline.add(position=count_before(lit(True))).rows
        return _nest_readings(
            indexed_readings.withColumn(
                "page_no", expr(f"position DIV {page_size} + 1")
            ),
            "page_no",
        )
    if timeline.sliced is None:
        return _nest_readings(timeline.ordinary)
    # Sort a hot key's slices in parallel, so that only the final concatenation runs in a single task.
    skewed_sessions = (
        _nest_readings(timeline.sliced, SLICE_COLUMN)
        .groupBy("ga_session_id")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.max("worst_lcp").alias("worst_lcp"),
            flatten(
                sort_array(collect_list(struct(SLICE_COLUMN, "readings")))["readings"]
            ).alias("readings"),
        )
    )
    return _nest_readings(timeline.ordinary).unionByName(skewed_sessions)


def _nest_readings(readings: DataFrame, *extra_keys: str) -> DataFrame:
    return readings.groupBy("ga_session_id", *extra_keys).agg(
        count("*").alias("reading_count"),
        F.max(when(col("metric_name") == "LCP", col("value"))).alias("worst_lcp"),
        sort_array(
            collect_list(struct("measured_at", "metric_name", "metric_id", "value"))
        ).alias("readings"),
    )


def query_web_vitals_summary(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the vitals table and return it."""
    target = target or Warehouse.scratch(spark)
    table = build_web_vitals_summary(
        read_events(spark, sf_dir), target, datetime.now(UTC)
    )
    return table.read().drop(EVENT_DAY)


def query_web_vitals_by_visitor_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings enriched with per-visitor session attributes."""
    return web_vitals_by_visitor_session(read_events(spark, sf_dir))


def query_session_vitals_nested(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each session ID's readings as one nested record."""
    return session_vitals_nested(read_events(spark, sf_dir))
