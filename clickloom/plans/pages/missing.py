"""Report on missing (404) pages and their referrers, and suggest redirects."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from clickloom.events import has_event_name
from clickloom.functions.params import string_param, text_param
from clickloom.functions.times import as_utc, from_micros
from clickloom.functions.urls import extract_host, path_param
from clickloom.operators.edit_distance import nearest_neighbors
from clickloom.plans.event_tables import EVENT_DAY, event_time_columns, with_event_day
from clickloom.scratch import materialize
from clickloom.sources.inputs import read_events
from clickloom.sources.warehouse import Table, Warehouse

MISSING_PAGE_TYPE = "404"


def is_missing_page() -> Column:
    """Return whether the event occurred on a missing page, or null if it has no page type."""
    return text_param("page_type") == MISSING_PAGE_TYPE


def page_views(events: DataFrame) -> DataFrame:
    """Flatten page views with their event-level campaign tags, page type and referrer. Duplicates are retained."""
    return events.where(has_event_name("page_view")).select(
        *event_time_columns(),
        *[
            string_param(key).alias(key)
            for key in ("source", "medium", "campaign", "page_location")
        ],
        text_param("page_type").alias("page_type"),
        string_param("page_referrer").alias("page_referrer"),
    )


def missing_pages_table(target: Warehouse) -> Table:
    """Return the missing-pages report table. It holds all page views so that 404 rates can be calculated."""
    return target.table("missing_pages", partition_by=EVENT_DAY)


def build_missing_pages(
    source: DataFrame, target: Warehouse, run_time: datetime
) -> Table:
    """Create or replace the page-view table from all of `source`."""
    table = missing_pages_table(target)
    table.overwrite(
        with_event_day(page_views(source)), run_time=as_utc(run_time).isoformat()
    )
    return table


def broken_link_report(events: DataFrame) -> DataFrame:
    """Aggregate views of missing pages by page path and referrer."""
    views = events.where(has_event_name("page_view") & is_missing_page()).select(
        path_param("page_location").alias("page_path"),
        path_param("page_referrer").alias("referrer_path"),
        (string_param("campaign") != "").alias("has_campaign"),
        "user_pseudo_id",
        "event_timestamp",
    )
    link_kind = (
        when(col("referrer_path").isNull(), "direct")
        .when(
            extract_host(col("referrer_path")) == extract_host(col("page_path")),
            "internal",
        )
        .otherwise("external")
    )
    return (
        views.where("page_path IS NOT NULL")
        .groupBy("page_path", "referrer_path", link_kind.alias("link_kind"))
        .agg(
            count("*").alias("page_views"),
            count_distinct("user_pseudo_id").alias("visitors"),
            count_if("has_campaign").alias("campaign_views"),
            from_micros(F.min("event_timestamp")).alias("first_seen_at"),
            from_micros(F.max("event_timestamp")).alias("last_seen_at"),
        )
    )


def redirect_suggestions(events: DataFrame, max_distance: int = 2) -> DataFrame:
    """Match each missing path to the nearest live path within `max_distance` edits, breaking ties by most views."""
    path_counts = materialize(
        events.where(has_event_name("page_view"))
        .select(
            path_param("page_location").alias("text"),
            is_missing_page().alias("is_missing"),
        )
        .groupBy("text")
        .agg(
            count_if("is_missing").alias("missing_views"),
            count_if(~col("is_missing")).alias("live_views"),
        )
        .where("text IS NOT NULL")
    )
    missing_paths = path_counts.where("missing_views > 0")
    live_paths = path_counts.where("live_views > missing_views").selectExpr(
        "text", "-live_views AS rank"
    )
    matches = nearest_neighbors(
        missing_paths.select("text"), live_paths, max_distance
    ).withColumnRenamed("probe", "text")
    return missing_paths.join(matches, "text", "left").selectExpr(
        "text AS missing_path",
        "missing_views",
        "candidate AS suggested_path",
        "distance",
        "-rank AS suggested_views",
    )


def query_missing_pages(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the page-view table and return it."""
    target = target or Warehouse.scratch(spark)
    table = build_missing_pages(read_events(spark, sf_dir), target, datetime.now(UTC))
    return table.read().drop(EVENT_DAY)


def query_broken_link_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return missing pages with their referrers and campaign view counts."""
    return broken_link_report(read_events(spark, sf_dir))


def query_redirect_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most similar live path for each missing page."""
    return redirect_suggestions(read_events(spark, sf_dir))
