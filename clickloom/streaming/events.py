"""Streaming jobs for the event export: errors, sessions and hourly traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from clickloom.events import SESSION_KEYS, has_event_name
from clickloom.functions.params import string_param, text_param
from clickloom.functions.times import event_time, from_micros
from clickloom.plans.event_tables import EVENT_DAY, event_time_columns, with_event_day
from clickloom.plans.pages.missing import is_missing_page
from clickloom.plans.sessions.rollup import aggregate_sessions, stage_count_column
from clickloom.sources.inputs import stream_table
from clickloom.sources.live_table import LiveTable
from clickloom.sources.warehouse import Table, Warehouse
from clickloom.streaming.runner import (
    start_append_stream,
    start_upsert_stream,
    with_optional_watermark,
)

ERROR_KEY = [
    "event_timestamp",
    "user_pseudo_id",
    "page_location",
    "error_type",
    "error_filename",
    "error_message",
]


def live_errors_table(target: Warehouse) -> Table:
    """Return the output table of `start_website_errors`."""
    return target.table("live_website_errors", partition_by=EVENT_DAY)


def start_website_errors(
    events: DataFrame, target: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated exception events to the error table.

    Each batch is deduplicated against the table partitions it affects, so the stream is stateless and duplicates
    are detected no matter how late they arrive.
    """
    timestamp_col, day_start_col = event_time_columns()
    errors = with_event_day(
        events.where(has_event_name("exception")).select(
            timestamp_col,
            "user_pseudo_id",
            *[
                string_param(key).alias(key)
                for key in ("page_location", "error_type", "error_filename")
            ],
            text_param("error_message").alias("error_message"),
            day_start_col,
        )
    )
    return start_append_stream(live_errors_table(target), errors, ERROR_KEY, interval)


def live_sessions_table(target: Warehouse) -> LiveTable:
    """Return the output table of `start_user_sessions`."""
    return LiveTable(target, "live_user_sessions", "session_date", SESSION_KEYS)


def start_user_sessions(
    events: DataFrame, target: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert one row per session. State holds a few aggregates per session, including those without page views."""
    aggregations = {
        "session_first_visit": F.max(has_event_name("first_visit").cast("long")),
        **{
            stage_count_column(stage): count_if(has_event_name(stage))
            for stage in ("page_view", "add_to_cart", "purchase")
        },
        "session_purchase_revenue_in_usd": (
            F.sum,
            col("ecommerce.purchase_revenue_in_usd"),
        ),
    }
    sessions = aggregate_sessions(events, **aggregations).select(
        *SESSION_KEYS,
        "session_date",
        from_micros(col("first_at")).alias("session_start_timestamp"),
        from_micros(col("last_at")).alias("session_end_timestamp"),
        *aggregations,
    )
    return start_upsert_stream(live_sessions_table(target), sessions, interval)


def hourly_traffic_table(target: Warehouse) -> LiveTable:
    """Return the output table of `start_hourly_traffic`."""
    return LiveTable(
        target, "live_hourly_traffic", EVENT_DAY, ["hour_start", "device_category"]
    )


def start_hourly_traffic(
    events: DataFrame,
    target: Warehouse,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Upsert event counts and exact distinct visitor counts per UTC hour and device category."""
    count_conditions = {
        "event_count": lit(True),
        "page_views": has_event_name("page_view"),
        "missing_views": has_event_name("page_view") & is_missing_page(),
        "errors": has_event_name("exception"),
        "purchases": has_event_name("purchase"),
    }
    timestamped_df = with_optional_watermark(
        events.withColumn("instant", event_time()), "instant", max_lateness
    )
    group_cols = [
        window("instant", "1 hour").alias("hour"),
        col("device.category").alias("device_category"),
    ]
    # Streaming does not support distinct aggregations, so add one deduplicated row per visitor and group to count.
    visitors = (
        timestamped_df.where("user_pseudo_id IS NOT NULL")
        .select(*group_cols, "user_pseudo_id")
        .dropDuplicates()
    )
    hourly_traffic = with_event_day(
        timestamped_df.select(
            *group_cols,
            *[condition.alias(name) for name, condition in count_conditions.items()],
        )
        .unionByName(visitors, allowMissingColumns=True)
        .groupBy("hour", "device_category")
        .agg(
            *[count_if(name).alias(name) for name in count_conditions],
            count("user_pseudo_id").alias("visitors"),
        )
        .select(
            col("hour.start").alias("hour_start"),
            "device_category",
            *count_conditions,
            "visitors",
        ),
        "hour_start",
    )
    return start_upsert_stream(hourly_traffic_table(target), hourly_traffic, interval)


def query_stream_website_errors(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Stream the export into the error table and return it."""
    target = target or Warehouse.scratch(spark)
    start_website_errors(
        stream_table(spark, sf_dir, "export_events"), target
    ).awaitTermination()
    return live_errors_table(target).read().drop(EVENT_DAY)


def query_stream_user_sessions(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Stream the export into the sessions table and return it."""
    target = target or Warehouse.scratch(spark)
    start_user_sessions(
        stream_table(spark, sf_dir, "export_events"), target
    ).awaitTermination()
    return live_sessions_table(target).read()


def query_stream_hourly_traffic(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Stream the export into the hourly traffic table and return it."""
    target = target or Warehouse.scratch(spark)
    start_hourly_traffic(
        stream_table(spark, sf_dir, "export_events"), target
    ).awaitTermination()
    return hourly_traffic_table(target).read().drop(EVENT_DAY)
