"""Error reports: issue grouping, rates by browser, spike detection and conversion impact."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    regexp_replace,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    trim,
    try_divide,
    try_element_at,
    try_subtract,
    unix_micros,
    when,
    zeroifnull,
)

from clickloom.events import (
    SHOPPING_STAGES,
    SESSION_KEYS,
    has_event_name,
    select_session_events,
)
from clickloom.functions.params import int_param, string_param, text_param
from clickloom.functions.times import (
    DAY,
    MINUTE,
    event_time,
    from_micros,
    seconds_between,
    utc_date,
)
from clickloom.functions.urls import path_param
from clickloom.operators.timeline import Timeline, count_before, following, previous
from clickloom.scratch import materialize
from clickloom.sources.inputs import read_events

# Number of groups for the first merge stage, so that no single task merges a sketch from every input split.
_SKETCH_GROUPS = 256


def error_groups(events: DataFrame, new_within_days: int = 7) -> DataFrame:
    """Group exceptions that differ only in numbers or whitespace into issues, with counts and first/last seen times.

    Bare HTTP status codes are not masked. An issue is new if it was first seen within `new_within_days` of the
    latest exception.
    """
    exceptions = events.where(has_event_name("exception"))
    pattern = trim(
        regexp_replace(
            regexp_replace(string_param("error_message"), "[0-9]+", "#"), r"\s+", " "
        )
    )
    latest_timestamp = exceptions.agg(F.max("event_timestamp")).scalar()
    return (
        exceptions.groupBy(
            string_param("error_type").alias("error_type"),
            coalesce(pattern, int_param("error_message").cast("string")).alias(
                "message_pattern"
            ),
            path_param("error_filename").alias("script_path"),
        )
        .agg(
            count("*").alias("occurrences"),
            count_distinct("user_pseudo_id").alias("visitors"),
            count_distinct("event_date").alias("active_days"),
            from_micros(F.min("event_timestamp")).alias("first_seen_at"),
            from_micros(F.max("event_timestamp")).alias("last_seen_at"),
        )
        .withColumn(
            "is_new",
            unix_micros("first_seen_at") + new_within_days * DAY >= latest_timestamp,
        )
    )


def error_rate_by_browser(events: DataFrame) -> DataFrame:
    """Compute exceptions per 1,000 page views by browser version and OS, and the ratio to the site-wide rate."""
    views_and_errors = events.where(has_event_name("page_view", "exception"))
    view_count = count_if(has_event_name("page_view"))
    error_count = count_if(has_event_name("exception"))
    error_rate = try_divide(1000 * error_count, view_count)
    return (
        views_and_errors.groupBy(
            "device.web_info.browser",
            "device.web_info.browser_version",
            "device.operating_system",
        )
        .agg(
            view_count.alias("page_views"),
            error_count.alias("errors"),
            count_if(
                has_event_name("exception")
                & (string_param("error_type") == "javascript")
            ).alias("script_errors"),
            error_rate.alias("errors_per_1000_views"),
        )
        .withColumn(
            "rate_ratio",
            try_divide(
                "errors_per_1000_views", views_and_errors.agg(error_rate).scalar()
            ),
        )
    )


def detect_error_spikes(
    events: DataFrame,
    baseline_days: int = 7,
    min_errors: int = 10,
    z_threshold: int = 3,
) -> DataFrame:
    """Compute zero-filled daily counts per error type and flag spikes above a rolling baseline."""
    exceptions = events.where(has_event_name("exception")).select(
        string_param("error_type").alias("error_type"),
        utc_date(event_time()).alias("error_date"),
    )
    date_spine = exceptions.agg(
        sequence(F.min("error_date"), F.max("error_date"))
    ).scalar()
    counts = (
        exceptions.where("error_date IS NOT NULL")
        .groupBy("error_type", "error_date")
        .count()
    )
    # Each error type's map and window partition are bounded at one entry per day.
    daily_counts = (
        counts.groupBy("error_type")
        .agg(
            map_from_entries(collect_list(struct("error_date", "count"))).alias(
                "by_date"
            )
        )
        .withColumn("calendar", date_spine)
        .withColumn("error_date", explode("calendar"))
        .select(
            "error_type",
            "error_date",
            zeroifnull(try_element_at("by_date", "error_date")).alias("errors"),
        )
    )
    baseline_window = (
        Window.partitionBy("error_type")
        .orderBy("error_date")
        .rowsBetween(-baseline_days, -1)
    )
    has_baseline = count("*").over(baseline_window) == baseline_days
    # The z-score test is rearranged to use integer arithmetic, so a count exactly at the threshold is never flagged.
    error_count = col("errors").cast("decimal(14, 0)")
    baseline_sum = F.sum(error_count).over(baseline_window)
    scaled_deviation = baseline_days * error_count - baseline_sum
    scaled_variance = (
        baseline_days * F.sum(error_count * error_count).over(baseline_window)
        - baseline_sum * baseline_sum
    )
    is_spike = (
        (error_count >= min_errors)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance)
    )
    return daily_counts.withColumns(
        {
            "baseline_mean": when(
                has_baseline, baseline_sum.cast("double") / baseline_days
            ),
            "baseline_stddev": when(
                has_baseline, sqrt(scaled_variance) / baseline_days
            ),
            "is_spike": has_baseline & is_spike,
        }
    )


def error_conversion_impact(events: DataFrame) -> DataFrame:
    """Compare the count and completion rate of checkouts affected by each error type with all other checkouts.

    A checkout lasts from a session's first `begin_checkout` through the first subsequent purchase, if any.
    """
    event_names = ("begin_checkout", "exception", "purchase")
    session_events = select_session_events(
        events,
        event_names,
        kind_no=array_position(lit(list(event_names)), col("event_name")),
        error_type=when(has_event_name("exception"), string_param("error_type")),
    )
    checkout_started = col("begins") > 0
    annotated_events = (
        Timeline.of(
            session_events.distinct(), SESSION_KEYS, ["at", "kind_no", "error_type"]
        )
        .add(
            begins=count_before(has_event_name("begin_checkout")),
            bought_at=following(when(has_event_name("purchase"), col("at"))),
        )
        .add(completions=count_before(has_event_name("purchase") & checkout_started))
        .rows
    )
    is_checkout_start = has_event_name("begin_checkout") & ~checkout_started
    is_checkout_error = (
        has_event_name("exception") & checkout_started & (col("completions") == 0)
    )
    counts = materialize(
        annotated_events.where(is_checkout_start | is_checkout_error)
        .select(
            *SESSION_KEYS,
            "event_name",
            "error_type",
            col("bought_at").isNotNull().alias("is_completed"),
        )
        .distinct()
        .groupBy("event_name", "error_type")
        .agg(count("*").alias("checkouts"), count_if("is_completed").alias("completed"))
    )
    totals = (
        counts.where(has_event_name("begin_checkout"))
        .select(struct("checkouts", "completed"))
        .scalar()
    )
    return (
        counts.where(has_event_name("exception"))
        .select(
            "error_type",
            *[col(name).alias(f"hit_{name}") for name in ("checkouts", "completed")],
            *[
                (totals[name] - col(name)).alias(f"other_{name}")
                for name in ("checkouts", "completed")
            ],
        )
        .withColumn("hit_rate", try_divide("hit_completed", "hit_checkouts"))
        .withColumn("other_rate", try_divide("other_completed", "other_checkouts"))
    )


def error_preceding_action(events: DataFrame, lookback_minutes: int = 30) -> DataFrame:
    """Return each session's error timestamps with the preceding shopping action, to help reproduce the errors.

    Ties between simultaneous actions are broken by the later shopping stage, then by ascending page URL.
    """
    session_events = select_session_events(
        events, ("exception", *SHOPPING_STAGES), page=string_param("page_location")
    )
    action = struct(
        (-array_position(lit(list(SHOPPING_STAGES)), col("event_name"))).alias(
            "precedence"
        ),
        col("page").isNull().alias("has_no_page"),
        "page",
        "event_name",
        "at",
    )
    events_by_timestamp = session_events.groupBy("at", *SESSION_KEYS).agg(
        count_if(has_event_name("exception")).alias("errors"),
        F.min(when(~has_event_name("exception"), action)).alias("action"),
    )
    latest_action = coalesce("action", "earlier_action")
    return (
        Timeline.of(events_by_timestamp, SESSION_KEYS, ["at"])
        .add(earlier_action=previous(col("action")))
        .rows.where("errors > 0")
        .withColumn(
            "action",
            when(
                try_subtract("at", latest_action["at"]) <= lookback_minutes * MINUTE,
                latest_action,
            ),
        )
        .select(
            *SESSION_KEYS,
            from_micros(col("at")).alias("error_at"),
            "errors",
            col("action.event_name").alias("action_name"),
            col("action.page").alias("action_page"),
            seconds_between("action.at", "at").alias("seconds_before"),
        )
    )


def find_frequent_errors(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find messages that make up more than `min_share` of all exceptions, in one pass with bounded memory.

    The frequent-items sketch overestimates by less than a tenth of `min_share` and never underestimates. There
    are no false negatives, but messages just below the threshold may also be returned.
    """
    max_items_tracked = int(40 / min_share)
    messages = events.where(has_event_name("exception")).select(
        text_param("error_message").alias("message")
    )
    sketches = (
        messages.where("message IS NOT NULL")
        .groupBy((spark_partition_id() % _SKETCH_GROUPS).alias("sketch_group"))
        .agg(
            expr(f"approx_top_k_accumulate(message, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("errors"),
        )
    )
    # Group by a constant so that empty input yields no rows; an empty set of sketches cannot be combined.
    merged_sketch = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("errors").alias("total_errors"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))",
            "total_errors",
        )
        .where(col("count") > min_share * col("total_errors"))
        .selectExpr("item AS error_message", "count AS occurrences", "total_errors")
    )


def query_error_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exceptions into issues."""
    return error_groups(read_events(spark, sf_dir))


def query_error_rate_by_browser(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exceptions per 1,000 page views by browser and operating system."""
    return error_rate_by_browser(read_events(spark, sf_dir))


def query_error_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily counts per error type, with spikes flagged."""
    return detect_error_spikes(read_events(spark, sf_dir))


def query_error_conversion_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare checkout completion rates with and without each error type."""
    return error_conversion_impact(read_events(spark, sf_dir))


def query_error_preceding_action(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last shopping action before each error."""
    return error_preceding_action(read_events(spark, sf_dir))


def query_approx_frequent_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return messages that make up more than 1% of all exceptions, with approximate counts."""
    return find_frequent_errors(read_events(spark, sf_dir))
