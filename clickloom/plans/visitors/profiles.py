"""Visitor lifetime profiles, cohort retention, and customer group history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, first, when

from clickloom.events import has_event_name
from clickloom.functions.aggregates import timestamped_value, sum_or_zero
from clickloom.functions.params import user_property
from clickloom.functions.times import from_micros, week_start
from clickloom.operators.joins import with_group_totals
from clickloom.operators.timeline import collapse_state_runs
from clickloom.plans.sessions.reports import revenue_usd
from clickloom.plans.sessions.rollup import aggregate_sessions, user_sessions
from clickloom.sources.inputs import read_events


def visitor_lifetime_profiles(events: DataFrame) -> DataFrame:
    """Aggregate activity, revenue, acquisition and first-purchase metrics for each visitor with a session."""
    sessions = aggregate_sessions(
        events,
        page_views=count_if(has_event_name("page_view")),
        purchases=count_if(has_event_name("purchase")),
        revenue=(F.sum, col("ecommerce.purchase_revenue_in_usd")),
        ltv_revenue=(F.max, col("user_ltv.revenue")),
        acquisition=(
            F.min,
            timestamped_value(col("traffic_source.medium"), col("event_timestamp")),
        ),
        bought_at=F.min(when(has_event_name("purchase"), col("at"))),
    )
    return (
        with_group_totals(
            sessions, ["user_pseudo_id"], first_bought_at=F.min("bought_at")
        )
        .groupBy("user_pseudo_id")
        .agg(
            count("*").alias("sessions"),
            from_micros(F.min("first_at")).alias("first_seen_at"),
            from_micros(F.max("last_at")).alias("last_seen_at"),
            F.sum("page_views").alias("page_views"),
            F.sum("purchases").alias("purchases"),
            sum_or_zero("revenue").alias("revenue_usd"),
            F.max("ltv_revenue").alias("ltv_revenue"),
            F.min("acquisition")["value"].alias("acquisition_medium"),
            from_micros(F.min("bought_at")).alias("first_purchase_at"),
            F.sum((col("first_at") <= col("first_bought_at")).cast("long")).alias(
                "sessions_to_purchase"
            ),
        )
    )


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for visitor cohorts defined by first-visit week."""
    # Pre-aggregate so the window functions process only one row per visitor-week or cohort-week.
    visitor_weeks = sessions.groupBy(
        "user_pseudo_id", week_start("session_date").alias("week")
    ).agg(F.max("session_first_visit").alias("first_visit"), revenue_usd())
    cohort_week = F.min(when(col("first_visit") == 1, col("week"))).over(
        Window.partitionBy("user_pseudo_id")
    )
    cohort_weeks = (
        visitor_weeks.withColumn("cohort_week", cohort_week)
        .where("week >= cohort_week")
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(
            count("*").alias("active_visitors"),
            F.sum("revenue_usd").alias("revenue_usd"),
        )
    )
    cohort_size = first("active_visitors").over(
        Window.partitionBy("cohort_week").orderBy("weeks_since")
    )
    return cohort_weeks.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_visitors",
        (col("active_visitors") / cohort_size).alias("retention"),
        "revenue_usd",
    )


def customer_group_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's customer group. Timestamp ties use the smallest group name."""
    customer_group = user_property("customer_group_name")
    observations = (
        events.select(
            "user_id", col("event_timestamp").alias("at"), customer_group.alias("name")
        )
        .where("user_id IS NOT NULL AND name IS NOT NULL")
        .groupBy("at", "user_id")
        .agg(F.min("name").alias("customer_group_name"))
    )
    return collapse_state_runs(observations, ["user_id"], "customer_group_name").select(
        "user_id",
        col("run_no").alias("version_no"),
        "customer_group_name",
        from_micros(col("first_at")).alias("valid_from"),
        from_micros(col("next_at")).alias("valid_to"),
        col("next_at").isNull().alias("is_current"),
    )


def query_visitor_lifetime_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one lifetime profile per visitor."""
    return visitor_lifetime_profiles(read_events(spark, sf_dir))


def query_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly retention and revenue for new-visitor cohorts."""
    return cohort_retention(user_sessions(read_events(spark, sf_dir)))


def query_customer_group_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's customer group history."""
    return customer_group_history(read_events(spark, sf_dir))
