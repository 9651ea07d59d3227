"""Traffic and conversion reports. Each takes the stored sessions table, or `user_sessions(events)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    posexplode,
    try_divide,
    unix_micros,
)

from clickloom.events import SHOPPING_STAGES
from clickloom.functions.aggregates import sum_or_zero
from clickloom.functions.times import SECOND
from clickloom.functions.urls import extract_path
from clickloom.plans.sessions.rollup import reached_stage, user_sessions
from clickloom.sources.inputs import read_events

# Default channel values for sessions without campaign tags.
CHANNEL_DEFAULTS = {"medium": "(none)", "source": "(direct)", "campaign": "(not set)"}


def channel(dimension: str) -> Column:
    """Return the session's medium, source or campaign, replacing null with the default value."""
    return coalesce(f"session_{dimension}", lit(CHANNEL_DEFAULTS[dimension]))


def revenue_usd() -> Column:
    """Sum the USD revenue of a group of sessions."""
    return sum_or_zero("session_purchase_revenue_in_usd").alias("revenue_usd")


def daily_traffic_overview(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, visitors, engagement, purchases, revenue and mean duration by session date."""
    duration_micros = unix_micros("session_end_timestamp") - unix_micros(
        "session_start_timestamp"
    )
    return sessions.groupBy("session_date").agg(
        count("*").alias("sessions"),
        count_distinct("user_pseudo_id").alias("visitors"),
        F.sum("session_first_visit").alias("new_sessions"),
        count_if("session_engaged").alias("engaged_sessions"),
        F.sum("session_page_view_count").alias("page_views"),
        F.sum("session_purchase_count").alias("purchases"),
        revenue_usd(),
        avg(duration_micros / SECOND).alias("avg_duration_seconds"),
    )


def purchase_funnel(sessions: DataFrame) -> DataFrame:
    """Count the sessions that reach each shopping stage, by device category.

    Stages are counted independently, so a ratio above 1 means that shoppers can skip the previous stage.
    """
    stage_counts = sessions.groupBy(
        col("session_device_category").alias("device_category")
    ).agg(
        array(*[count_if(reached_stage(stage)) for stage in SHOPPING_STAGES]).alias(
            "counts"
        )
    )
    stages = stage_counts.select(
        "*", posexplode("counts").alias("position", "sessions")
    )
    return stages.select(
        "device_category",
        (col("position") + 1).alias("stage_no"),
        get(lit(list(SHOPPING_STAGES)), "position").alias("stage"),
        "sessions",
        try_divide("sessions", get("counts", 0)).alias("share_of_all"),
        try_divide("sessions", get("counts", col("position") - 1)).alias(
            "ratio_to_previous"
        ),
    )


def channel_performance(sessions: DataFrame) -> DataFrame:
    """Roll up sessions, conversion and revenue by medium, source and campaign; `depth` 2, 1 and 0 are subtotals."""
    return (
        sessions.withColumns(
            {dimension: channel(dimension) for dimension in CHANNEL_DEFAULTS}
        )
        .rollup(*CHANNEL_DEFAULTS)
        .agg(
            (len(CHANNEL_DEFAULTS) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("sessions"),
            count_distinct("user_pseudo_id").alias("visitors"),
            count_if(reached_stage("purchase")).alias("buying_sessions"),
            revenue_usd(),
        )
        .withColumn("conversion_rate", try_divide("buying_sessions", "sessions"))
        .select(
            "depth",
            *CHANNEL_DEFAULTS,
            "sessions",
            "visitors",
            "buying_sessions",
            "conversion_rate",
            "revenue_usd",
        )
    )


def landing_page_performance(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, carts, purchases and revenue by landing page."""
    return (
        sessions.groupBy(
            extract_path(col("session_landing_page")).alias("landing_path"),
            col("session_landing_page_type").alias("landing_page_type"),
        )
        .agg(
            count("*").alias("sessions"),
            count_if(col("session_page_view_count") == 1).alias("single_page_sessions"),
            count_if(reached_stage("add_to_cart")).alias("cart_sessions"),
            count_if(reached_stage("purchase")).alias("buying_sessions"),
            revenue_usd(),
        )
        .withColumn("revenue_per_session", col("revenue_usd") / col("sessions"))
    )


def query_daily_traffic_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily traffic KPIs."""
    return daily_traffic_overview(user_sessions(read_events(spark, sf_dir)))


def query_purchase_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the sessions reaching each of the eleven shopping stages."""
    return purchase_funnel(user_sessions(read_events(spark, sf_dir)))


def query_channel_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sessions, conversion and revenue by channel, with subtotals."""
    return channel_performance(user_sessions(read_events(spark, sf_dir)))


def query_landing_page_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return session and conversion metrics by landing page."""
    return landing_page_performance(user_sessions(read_events(spark, sf_dir)))
