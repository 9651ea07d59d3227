"""Performance reports over metric readings. Values keep their original units, and all percentiles are exact."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from clickloom.events import (
    SESSION_EVENTS,
    SESSION_KEYS,
    VITALS,
    has_event_name,
    select_session_events,
)
from clickloom.functions.aggregates import earliest, min_value_at_min_rank, sum_or_zero
from clickloom.functions.params import int_param, string_param, text_param
from clickloom.functions.times import week_start
from clickloom.functions.urls import path_param
from clickloom.operators.joins import join_null_safe
from clickloom.operators.percentiles import (
    overlapping_percentiles,
    percentiles,
    value_counts,
)
from clickloom.plans.vitals.readings import event_target, metric_readings, metric_value
from clickloom.scratch import materialize
from clickloom.sources.inputs import read_events

# The maximum passing p75 for each Core Web Vital, and the LCP above which a load is classified as slow.
GOOD_THRESHOLDS = {"LCP": 2500, "INP": 200, "CLS": 0.1}
POOR_LCP_THRESHOLD = 4000

# Minimum viewport widths, in pixels, for the medium and wide breakpoints.
MEDIUM_FROM, WIDE_FROM = 768, 1200

# Numeric severity of each rating; higher is worse.
GOOD, NEEDS_IMPROVEMENT, POOR = 1, 2, 3


def _severity() -> Column:
    rating = string_param("metric_rating")
    return (
        when(rating == "good", GOOD)
        .when(rating.isin("ni", "needs-improvement"), NEEDS_IMPROVEMENT)
        .when(rating == "poor", POOR)
    )


def vitals_daily_percentiles(events: DataFrame) -> DataFrame:
    """Compute each metric's mean, p50, p75 and p95 by day and device category."""
    keys = ["event_date", "metric_name", "device_category"]
    readings = metric_readings(events, device_category=(F.min, col("device.category")))
    return percentiles(
        value_counts(readings, keys), keys, [50, 75, 95]
    ).withColumnsRenamed({"size": "readings", "mean": "mean_value"})


def vitals_rating_breakdown(events: DataFrame) -> DataFrame:
    """Count each metric's readings by their worst rating, separately by country, browser, OS and page type."""
    dimensions = {
        "country": col("geo.country"),
        "browser": col("device.web_info.browser"),
        "os": col("device.operating_system"),
        "page_type": text_param("page_type"),
    }
    readings = metric_readings(
        events,
        severity=(F.max, _severity()),
        **{name: (F.min, value) for name, value in dimensions.items()},
    )
    severity = col("severity")
    return (
        readings.unpivot(
            ["metric_name", "severity"], list(dimensions), "dimension", "segment"
        )
        .groupBy("metric_name", "dimension", "segment")
        .agg(
            count("*").alias("readings"),
            count_if(severity == GOOD).alias("good"),
            count_if(severity == NEEDS_IMPROVEMENT).alias("needs_improvement"),
            count_if(severity == POOR).alias("poor"),
            count_if(severity.isNull()).alias("unrated"),
        )
        .withColumn("good_share", try_divide("good", col("readings") - col("unrated")))
    )


def page_vitals_assessment(events: DataFrame) -> DataFrame:
    """Assess whether each page passes Core Web Vitals. INP is optional because it requires a user interaction."""
    keys = ["page_path", "metric_name"]
    readings = metric_readings(
        events, list(GOOD_THRESHOLDS), page_path=(F.min, path_param("page_location"))
    )
    by_metric = percentiles(
        value_counts(readings.where("page_path IS NOT NULL"), keys), keys, [75]
    )
    p75 = {
        metric: F.max(when(col("metric_name") == metric, col("p75")))
        for metric in GOOD_THRESHOLDS
    }
    verdict = (
        when(
            greatest(
                *[
                    p75[metric] > threshold
                    for metric, threshold in GOOD_THRESHOLDS.items()
                ]
            ),
            "fail",
        )
        .when(p75["LCP"].isNull() | p75["CLS"].isNull(), "incomplete")
        .otherwise("pass")
    )
    return by_metric.groupBy("page_path").agg(
        F.sum("size").alias("readings"),
        *[value.alias(f"{metric.lower()}_p75") for metric, value in p75.items()],
        verdict.alias("verdict"),
    )


def vitals_rolling_p75(events: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute each metric's rolling p75 by page type, over the `window_days` ending on each day with readings."""
    series_keys = ["metric_name", "page_type"]
    readings = metric_readings(events, page_type=(F.min, text_param("page_type")))
    counts = materialize(value_counts(readings, [*series_keys, "event_date"]))
    window_ends = sequence("event_date", date_add("event_date", window_days - 1))
    rolling_p75 = overlapping_percentiles(counts, series_keys, window_ends, [75])
    observed_dates = counts.select(
        *series_keys, col("event_date").alias("group")
    ).distinct()
    return join_null_safe(
        rolling_p75, observed_dates, [*series_keys, "group"], "left_semi"
    ).selectExpr(*series_keys, "group AS window_end", "size AS readings", "p75")


def vitals_weekly_regressions(
    events: DataFrame, min_readings: int = 20, regression_ratio: float = 1.25
) -> DataFrame:
    """Compute weekly p75 by metric and page type, flagging week-over-week ratios above `regression_ratio`."""
    series_keys = ["metric_name", "page_type"]
    keys = [*series_keys, "week_start"]
    readings = metric_readings(events, page_type=(F.min, text_param("page_type")))
    weekly_p75 = percentiles(
        value_counts(readings.withColumn("week_start", week_start("event_date")), keys),
        keys,
        [75],
    )
    previous_week_window = (
        Window.partitionBy(*series_keys)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )

    def previous_week_value(column: str) -> Column:
        return when(
            col("week_start").isNotNull(), F.max(column).over(previous_week_window)
        )

    week_over_week = weekly_p75.select(
        *keys,
        col("size").alias("readings"),
        "p75",
        coalesce(previous_week_value("size"), lit(0)).alias("previous_readings"),
        previous_week_value("p75").alias("previous_p75"),
    )
    is_regression = (
        (least("readings", "previous_readings") >= min_readings)
        & (col("previous_p75") > 0)
        & (col("p75") > regression_ratio * col("previous_p75"))
    )
    return week_over_week.withColumn("regressed", is_regression.eqNullSafe(True))


def vitals_worst_elements(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` elements per metric and page type, ranked by the number of readings rated worse than good."""

    def select_at_max_value(column: str) -> Column:
        return min_value_at_min_rank(col(column), rank=-col("value"))

    readings = metric_readings(
        events,
        debug_target=(select_at_max_value, event_target()),
        page_type=(select_at_max_value, text_param("page_type")),
        severity=(F.max, _severity()),
    )
    elements = (
        readings.where(~col("debug_target").isin("", "(not set)"))
        .groupBy("metric_name", "page_type", "debug_target")
        .agg(
            count_if(col("severity") > GOOD).alias("bad_readings"),
            count("*").alias("readings"),
            F.max("value").alias("max_value"),
        )
        .where("bad_readings > 0")
    )
    # Spark also applies the rank limit before the shuffle, so each task sends at most `top_n` rows per group.
    rank_window = Window.partitionBy("metric_name", "page_type").orderBy(
        desc("bad_readings"), "debug_target"
    )
    return (
        elements.withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top_n)
        .select(
            "metric_name",
            "page_type",
            "rank_no",
            "debug_target",
            "bad_readings",
            "readings",
            "max_value",
        )
    )


def vitals_by_client_hints(events: DataFrame) -> DataFrame:
    """Compute each metric's p75 over a cube of the three client hints; null marks a rolled-up dimension."""
    text_hints = {
        key: (F.min, string_param(key))
        for key in ("effective_connection_type", "save_data")
    }
    hints = [*text_hints, "viewport"]
    width = col("width")
    viewport = (
        when(width >= WIDE_FROM, "wide")
        .when(width >= MEDIUM_FROM, "medium")
        .when(width > 0, "narrow")
    )
    readings = metric_readings(
        events, width=(F.min, int_param("width")), **text_hints
    ).withColumn("viewport", viewport)
    counts = value_counts(readings.fillna("unknown", hints), ["metric_name", *hints])

    grouping_sets = [
        struct(
            *[
                when(lit(is_included), col(hint)).alias(hint)
                for hint, is_included in zip(hints, mask)
            ]
        )
        for mask in product([True, False], repeat=len(hints))
    ]
    cube = overlapping_percentiles(counts, ["metric_name"], array(*grouping_sets), [75])
    return cube.selectExpr("metric_name", "group.*", "size AS readings", "p75")


def vitals_conversion_impact(events: DataFrame) -> DataFrame:
    """Aggregate bounces, conversions and revenue by device category and the band of each session's first LCP."""
    is_session_event = ~has_event_name("LCP")
    session_events = select_session_events(
        events,
        (*SESSION_EVENTS, "LCP"),
        lcp=when(~is_session_event, metric_value()),
        category=when(is_session_event, col("device.category")),
        revenue=when(is_session_event, col("ecommerce.purchase_revenue_in_usd")),
    )
    sessions = session_events.groupBy(*SESSION_KEYS).agg(
        earliest("lcp").alias("lcp"),
        F.min("category").alias("device_category"),
        count_if(has_event_name("page_view")).alias("page_views"),
        F.max(has_event_name("purchase")).alias("bought"),
        F.sum("revenue").alias("revenue"),
    )
    lcp_band = (
        when(col("lcp").isNull(), "unmeasured")
        .when(col("lcp") <= GOOD_THRESHOLDS["LCP"], "fast")
        .when(col("lcp") <= POOR_LCP_THRESHOLD, "moderate")
        .otherwise("slow")
    )
    return (
        sessions.where("page_views > 0")
        .groupBy("device_category", lcp_band.alias("lcp_band"))
        .agg(
            count("*").alias("sessions"),
            count_if(col("page_views") == 1).alias("single_page_sessions"),
            count_if("bought").alias("buying_sessions"),
            avg(col("bought").cast("double")).alias("conversion_rate"),
            sum_or_zero("revenue").alias("revenue_usd"),
        )
    )


def vitals_tag_coverage(events: DataFrame) -> DataFrame:
    """Compute the fraction of sessions with a page view that reported a valid value, by browser and metric.

    Browsers that do not support a metric, or where the tag fails, are silently missing from its percentiles.
    """
    session_events = select_session_events(
        events,
        ("page_view", *VITALS),
        browser=col("device.web_info.browser"),
        has_value=metric_value().isNotNull(),
    )
    sessions = session_events.groupBy(*SESSION_KEYS).agg(
        F.min("browser").alias("browser"),
        F.max(has_event_name("page_view")).alias("has_page_view"),
        *[
            F.max(has_event_name(metric) & col("has_value")).alias(metric)
            for metric in VITALS
        ],
    )
    return (
        sessions.where("has_page_view")
        .groupBy("browser")
        .agg(
            count("*").alias("visits"),
            *[count_if(metric).alias(metric) for metric in VITALS],
        )
        .unpivot(["browser", "visits"], list(VITALS), "metric_name", "measured_visits")
        .selectExpr(
            "browser",
            "metric_name",
            "visits",
            "measured_visits",
            "measured_visits / visits AS coverage",
        )
    )


def query_vitals_daily_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each metric's daily percentiles by device category."""
    return vitals_daily_percentiles(read_events(spark, sf_dir))


def query_vitals_rating_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return reading counts per rating by country, browser, OS and page type."""
    return vitals_rating_breakdown(read_events(spark, sf_dir))


def query_page_vitals_assessment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's Core Web Vitals assessment."""
    return page_vitals_assessment(read_events(spark, sf_dir))


def query_vitals_rolling_p75(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each metric's p75 over a trailing 28-day window."""
    return vitals_rolling_p75(read_events(spark, sf_dir))


def query_vitals_weekly_regressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag week-over-week vitals regressions by page type."""
    return vitals_weekly_regressions(read_events(spark, sf_dir))


def query_vitals_worst_elements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the elements with the most readings rated worse than good."""
    return vitals_worst_elements(read_events(spark, sf_dir))


def query_vitals_by_client_hints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each metric's p75 by connection type, data-saver flag and viewport size."""
    return vitals_by_client_hints(read_events(spark, sf_dir))


def query_vitals_conversion_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bounces, conversions and revenue by device category and LCP band."""
    return vitals_conversion_impact(read_events(spark, sf_dir))


def query_vitals_tag_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each metric's session coverage by browser."""
    return vitals_tag_coverage(read_events(spark, sf_dir))
