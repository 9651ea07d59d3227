"""Transform raw web-vitals callbacks and page loads from the site's first-party collector.

The collector has at-least-once delivery, and rows with the same `report_id` are exact duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from clickloom.functions.values import is_finite, nearest_integer, non_empty, non_zero
from clickloom.operators.percentiles import percentiles, value_counts
from clickloom.sources.inputs import read_table

# Attribution fields holding the target element and time for layout shifts, paints and interactions, in that order.
TARGET_FIELDS = ("largest_shift_target", "element", "event_target")
TIME_FIELDS = ("largest_shift_time", "lcp_entry.start_time", "event_time")

# Absolute floating-point tolerance when comparing summed deltas with the final value.
DELTA_TOLERANCE = 0.0000005


def _attribution_columns() -> list[Column]:
    """Normalize metric-specific attribution fields into target, event type, load state and time columns."""
    targets = [non_empty(col(f"attribution.{field}")) for field in TARGET_FIELDS]
    times = [non_zero(col(f"attribution.{field}")) for field in TIME_FIELDS]
    blank = lit("")
    return [
        when(col("attribution").isNull(), "(not set)")
        .otherwise(coalesce(*targets, blank))
        .alias("debug_target"),
        coalesce("attribution.event_type", blank).alias("debug_event_type"),
        coalesce("attribution.load_state", blank).alias("debug_timing"),
        coalesce(*times).alias("event_time"),
    ]


def vitals_tag_events(reports: DataFrame) -> DataFrame:
    """Build one analytics event per report. `value` holds the delta, so it is additive within a metric instance."""
    return reports.select(
        "report_id",
        col("metric_name").alias("event_name"),
        col("metric_delta").alias("value"),
        "metric_id",
        "metric_value",
        "metric_delta",
        col("rating").alias("metric_rating"),
        *_attribution_columns(),
    ).dropDuplicates(["report_id"])


def vitals_data_layer_records(reports: DataFrame) -> DataFrame:
    """Build one nested tag-manager record per report. The rounded fields scale CLS by 1000."""
    scale = when(col("metric_name") == "CLS", 1000).otherwise(1)
    measurement = struct(
        *[
            col(f"metric_{field}").alias(field)
            for field in ("name", "id", "value", "delta")
        ],
        "rating",
        *[
            nearest_integer(col(f"metric_{field}") * scale).alias(f"{field}_rounded")
            for field in ("value", "delta")
        ],
        *_attribution_columns(),
    )
    records = reports.select(
        "report_id",
        lit("coreWebVitals").alias("event"),
        measurement.alias("measurement"),
    )
    return records.dropDuplicates(["report_id"])


def client_hints() -> dict[str, Column]:
    """Return column expressions for a page load's connection type, data-saver flag and viewport size.

    The first non-null connection struct is used, even if its fields are empty. A disabled data saver is
    indistinguishable from an unsupported one, so both map to 'unknown'.
    """
    connection = coalesce("nav_connection", "moz_connection", "webkit_connection")
    return {
        "effective_connection_type": coalesce(
            non_empty(connection["effective_type"]), lit("unknown")
        ),
        "save_data": when(connection["save_data"], "true").otherwise("unknown"),
        **{
            dim: coalesce(
                non_zero(col(f"inner_{dim}")),
                non_zero(col(f"client_{dim}")),
                f"body_{dim}",
            )
            for dim in ("width", "height")
        },
    }


def page_client_hints(page_loads: DataFrame) -> DataFrame:
    """Return the `client_hints` for each page load."""
    return page_loads.select(
        "load_id",
        "page_type",
        *[hint.alias(name) for name, hint in client_hints().items()],
    )


def vitals_delta_audit(reports: DataFrame) -> DataFrame:
    """Check each metric instance's summed deltas and maximum value against its final value."""
    is_valid = (
        col("metric_id").isNotNull()
        & is_finite(col("metric_value"))
        & is_finite(col("metric_delta"))
    )
    return (
        reports.where(is_valid)
        .select(
            "report_id",
            "reported_at",
            "metric_name",
            "metric_id",
            "metric_value",
            "metric_delta",
        )
        .distinct()
        .groupBy("metric_name", "metric_id")
        .agg(
            count("*").alias("reports"),
            F.sum("metric_delta").alias("delta_sum"),
            F.max("metric_value").alias("max_value"),
            max_by("metric_value", struct("reported_at", "report_id")).alias(
                "final_value"
            ),
        )
        .withColumn(
            "deltas_add_up",
            F.abs(col("delta_sum") - col("final_value")) <= DELTA_TOLERANCE,
        )
        .withColumn("max_overstates", col("max_value") > col("final_value"))
    )


def page_load_phases(reports: DataFrame, page_loads: DataFrame) -> DataFrame:
    """Compute p75 durations for server wait, first paint and largest paint, by page type and device category.

    Only includes loads whose first TTFB, FCP and LCP values are all present and satisfy 0 <= TTFB <= FCP <= LCP.
    """
    metrics = ("TTFB", "FCP", "LCP")
    sort_key = struct("reported_at", "report_id")
    first_values = [
        min_by("metric_value", when(col("metric_name") == name, sort_key)).alias(name)
        for name in metrics
    ]
    load_timings = (
        reports.where(
            col("metric_name").isin(*metrics) & is_finite(col("metric_value"))
        )
        .groupBy("load_id")
        .agg(*first_values)
        .where("0 <= TTFB AND TTFB <= FCP AND FCP <= LCP")
    )
    phases = {
        "server": "TTFB",
        "first_paint": "FCP - TTFB",
        "largest_paint": "LCP - FCP",
        "lcp": "LCP",
    }
    segment_keys = ["page_type", "device_category"]
    keys = [*segment_keys, "phase"]
    durations = load_timings.join(page_loads, "load_id").unpivot(
        segment_keys,
        [expr(duration_expr).alias(phase) for phase, duration_expr in phases.items()],
        "phase",
        "value",
    )
    return (
        percentiles(value_counts(durations, keys), keys, [75])
        .groupBy(*segment_keys)
        .agg(
            F.max("size").alias("loads"),
            *[
                F.max(when(col("phase") == phase, col("p75"))).alias(f"{phase}_p75")
                for phase in phases
            ],
        )
    )


def query_vitals_tag_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert raw vitals callbacks to analytics events."""
    return vitals_tag_events(read_table(spark, sf_dir, "vitals_reports"))


def query_vitals_data_layer_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert raw vitals callbacks to tag-manager records."""
    return vitals_data_layer_records(read_table(spark, sf_dir, "vitals_reports"))


def query_page_client_hints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page load's connection type, data-saver flag and viewport size."""
    return page_client_hints(read_table(spark, sf_dir, "page_loads"))


def query_vitals_delta_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each metric instance's deltas sum to its final value."""
    return vitals_delta_audit(read_table(spark, sf_dir, "vitals_reports"))


def query_page_load_phases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down page load time by phase."""
    return page_load_phases(
        read_table(spark, sf_dir, "vitals_reports"),
        read_table(spark, sf_dir, "page_loads"),
    )
