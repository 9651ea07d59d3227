"""Analyse site navigation within sessions and across the graph of followed links."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    lit,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from clickloom.events import SESSION_KEYS, has_event_name, select_session_events
from clickloom.functions.params import string_param, text_param
from clickloom.functions.times import seconds_between
from clickloom.functions.urls import path_param
from clickloom.operators.joins import with_group_totals
from clickloom.operators.pagerank import pagerank
from clickloom.operators.shortest_paths import compute_shortest_paths
from clickloom.operators.timeline import (
    SLICE_COLUMN,
    Timeline,
    count_before,
    following,
    previous,
)
from clickloom.scratch import materialize
from clickloom.sources.inputs import read_events

JOURNEY_SEPARATOR = " > "


def page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions. A null path represents a site entry or exit."""
    views = select_session_events(
        events, ["page_view"], path=path_param("page_location")
    ).where("path IS NOT NULL")
    sequenced_views = (
        Timeline.of(views.drop("event_name").distinct(), SESSION_KEYS, ["at", "path"])
        .add(last_view=previous(struct("at", "path")), next_at=following(col("at")))
        .rows
    )
    is_exit = col("is_exit")
    transitions = (
        sequenced_views.withColumn(
            "is_exit",
            explode(expr("if(next_at IS NULL, array(false, true), array(false))")),
        )
        .groupBy(
            when(is_exit, col("path"))
            .otherwise(col("last_view.path"))
            .alias("from_path"),
            when(~is_exit, col("path")).alias("to_path"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct(*SESSION_KEYS).alias("visits"),
            avg(when(~is_exit, seconds_between("last_view.at", "at"))).alias(
                "avg_seconds"
            ),
        )
    )
    return with_group_totals(
        transitions, ["from_path"], all_moves=F.sum("moves")
    ).selectExpr(
        "from_path",
        "to_path",
        "moves",
        "visits",
        "moves / all_moves AS share",
        "avg_seconds",
    )


def top_purchase_journeys(events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` page type sequences up to a session's first purchase, collapsing consecutive repeats."""
    page_type = when(
        has_event_name("page_view"), coalesce(text_param("page_type"), lit("(not set)"))
    )
    session_events = select_session_events(
        events,
        ["page_view", "purchase"],
        is_purchase=has_event_name("purchase"),
        page_type=page_type,
    )
    steps = (
        Timeline.of(
            session_events.drop("event_name").distinct(),
            SESSION_KEYS,
            ["at", "is_purchase", "page_type"],
        )
        .add(
            purchases=count_before(col("is_purchase")),
            last_type=previous(col("page_type")),
            bought_at=following(when(col("is_purchase"), col("at"))),
        )
        .rows.where(
            "NOT is_purchase AND purchases = 0 AND bought_at IS NOT NULL AND NOT page_type <=> last_type"
        )
    )

    def concat_ordered(column: str, order_by: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(order_by, column)))[column],
            JOURNEY_SEPARATOR,
        )

    # Concatenate per slice first, so that no single task has to process all the rows of a long session.
    partial_journeys = steps.groupBy(*SESSION_KEYS, SLICE_COLUMN).agg(
        concat_ordered("page_type", "at").alias("piece")
    )
    journeys = partial_journeys.groupBy(*SESSION_KEYS).agg(
        concat_ordered("piece", SLICE_COLUMN).alias("journey")
    )
    # Group by digest to avoid hashing, sorting and comparing long strings as grouping keys.
    by_digest = journeys.groupBy(unhex(sha2("journey", 256)).alias("digest"))
    journey_counts = materialize(
        by_digest.agg(first("journey").alias("journey"), count("*").alias("visits"))
    )
    # The unpartitioned ranking window runs after the limit, so it processes at most `top_n` rows.
    sort_order = [desc("visits"), asc("journey")]
    return (
        journey_counts.orderBy(*sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("rank_no"),
            "journey",
            "visits",
            (col("visits") / journey_counts.agg(F.sum("visits")).scalar()).alias(
                "share"
            ),
        )
    )


def build_link_graph(events: DataFrame) -> DataFrame:
    """Build the referrer-to-page edge list (`source`, `target`, `weight`), weighted by views, without self-loops."""
    return (
        events.where(has_event_name("page_view"))
        .groupBy(
            path_param("page_referrer").alias("source"),
            path_param("page_location").alias("target"),
        )
        .agg(count("*").alias("weight"))
        .where("source != target")
    )


def page_importance(events: DataFrame) -> DataFrame:
    """Compute each page's PageRank over the link graph, including external referrers."""
    return pagerank(build_link_graph(events)).withColumnRenamed("node", "page_path")


def page_click_depth(events: DataFrame) -> DataFrame:
    """Compute each viewed page's shortest distance from a home page over followed links, or null if unreachable."""
    edges = materialize(
        events.where(has_event_name("page_view"))
        .groupBy(
            path_param("page_referrer").alias("source"),
            path_param("page_location").alias("target"),
        )
        .agg(
            count("*").alias("views"),
            F.max(string_param("page_type") == "home").alias("is_home"),
        )
        .where("target IS NOT NULL")
    )
    pages = edges.groupBy(col("target").alias("node")).agg(
        F.sum("views").alias("page_views")
    )
    home_pages = edges.where("is_home").select(col("target").alias("node"))
    return pages.join(
        compute_shortest_paths(edges.where("source != target"), home_pages),
        "node",
        "left",
    ).selectExpr("node AS page_path", "depth", "via AS via_path", "page_views")


def query_page_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return page-to-page transitions, including entries and exits."""
    return page_transitions(read_events(spark, sf_dir))


def query_top_purchase_journeys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most common purchase journeys."""
    return top_purchase_journeys(read_events(spark, sf_dir))


def query_page_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's PageRank based on the links visitors followed."""
    return page_importance(read_events(spark, sf_dir))


def query_page_click_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's click depth from the home page."""
    return page_click_depth(read_events(spark, sf_dir))
