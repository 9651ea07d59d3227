"""Streaming jobs for browser telemetry: requests, vitals reports, errors and page loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_add,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import SECOND, from_micros, seconds_between, utc_date
from clickloom.functions.values import is_finite
from clickloom.operators.joins import skew_join
from clickloom.plans.errors.calls import has_failed, is_request
from clickloom.plans.event_tables import EVENT_DAY, with_event_day
from clickloom.plans.vitals.readings import metric_status
from clickloom.scratch import spooled
from clickloom.sources.inputs import stream_table
from clickloom.sources.live_table import LiveTable
from clickloom.sources.warehouse import Table, Warehouse
from clickloom.streaming.runner import (
    start_stream,
    start_upsert_stream,
    with_optional_watermark,
)

# An error matches its page load from one minute before the load starts (to allow for clock skew) to one hour after.
EARLIEST_ERROR_SECONDS = -60
LATEST_ERROR_SECONDS = 3_600
PAGE_CONTEXT = ["user_pseudo_id", "page_location", "page_type", "device_category"]


def alerts_table(target: Warehouse) -> LiveTable:
    """Return the output table of `start_request_error_alerts`."""
    return LiveTable(target, "live_request_alerts", EVENT_DAY, ["window_start"])


def start_request_error_alerts(
    calls: DataFrame,
    target: Warehouse,
    interval: str | None = None,
    max_lateness: str | None = None,
    min_failures: int = 3,
    min_failure_rate: float = 0.25,
) -> StreamingQuery:
    """Upsert an alert for each one-hour sliding window that reaches both request failure thresholds.

    An alert is retracted if late-arriving successes bring the window's failure rate back below the threshold.
    """
    requests = calls.where(is_request()).select(
        "call_id", "occurred_at", has_failed().alias("failed")
    )
    window_stats = with_event_day(
        with_optional_watermark(requests, "occurred_at", max_lateness)
        .dropDuplicates(["call_id", "occurred_at"])
        .groupBy(window("occurred_at", "60 minutes", "15 minutes"))
        .agg(count("*").alias("requests"), count_if("failed").alias("failures"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "requests",
            "failures",
            "failures / requests AS failure_rate",
        ),
        "window_start",
    )
    is_alert = (col("failures") >= min_failures) & (
        col("failure_rate") >= min_failure_rate
    )
    return start_upsert_stream(
        alerts_table(target), window_stats, interval, only=is_alert
    )


def latest_vitals_table(target: Warehouse) -> LiveTable:
    """Return the output table of `start_latest_vitals`, partitioned by each metric instance's first report date."""
    return LiveTable(
        target, "live_latest_vitals", "first_reported_on", ["metric_name", "metric_id"]
    )


def start_latest_vitals(
    reports: DataFrame,
    target: Warehouse,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Upsert the latest value of each metric instance, determined by report time rather than arrival order."""
    valid_reports = reports.where(
        col("metric_id").isNotNull() & is_finite(col("metric_value"))
    )
    latest_vitals = (
        with_optional_watermark(
            valid_reports.drop("attribution", "metric_delta"),
            "reported_at",
            max_lateness,
        )
        .dropDuplicates(["report_id", "reported_at"])
        .groupBy("metric_name", "metric_id")
        .agg(
            F.max(
                struct("reported_at", "report_id", "load_id", "metric_value", "rating")
            ).alias("latest"),
            F.min("reported_at").alias("first_reported_at"),
            count("*").alias("reports"),
        )
        .select(
            "metric_name",
            "metric_id",
            "latest.load_id",
            "latest.reported_at",
            "latest.metric_value",
            metric_status(col("latest.rating")).alias("metric_status"),
            "reports",
            utc_date("first_reported_at").alias("first_reported_on"),
        )
    )
    return start_upsert_stream(latest_vitals_table(target), latest_vitals, interval)


def errors_in_context_table(target: Warehouse) -> Table:
    """Return the output table of `start_errors_with_page_context`."""
    return target.table("live_errors_in_context", partition_by=EVENT_DAY)


def context_input_tables(target: Warehouse) -> tuple[Table, Table]:
    """Return the tables of initially unmatched errors and all page loads seen by `start_errors_with_page_context`."""
    return target.table("unmatched_errors", EVENT_DAY), target.table(
        "seen_page_loads", EVENT_DAY
    )


def start_errors_with_page_context(
    errors: DataFrame, loads: DataFrame, target: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Join each error to its page load and append the result, regardless of arrival order or lateness.

    The stream is stateless: loads and unmatched errors are deduplicated and stored by day, and each batch is joined
    to the partitions it can match. A page in an error loop creates a hot join key, which `skew_join` handles.
    """
    output_table, (unmatched_errors, seen_loads) = errors_in_context_table(
        target
    ), context_input_tables(target)
    errors = with_event_day(
        errors.select("error_id", "load_id", "occurred_at"), "occurred_at"
    )
    loads = with_event_day(
        loads.select("load_id", "started_at", *PAGE_CONTEXT), "started_at"
    )

    def write_batch(batch_df: DataFrame) -> None:
        new_errors = batch_df.where("occurred_at IS NOT NULL").select(*errors.columns)
        new_loads = batch_df.where("started_at IS NOT NULL").select(*loads.columns)
        seen_loads.insert_missing(new_loads, ["load_id"])
        pending_errors = _read_nearby_partitions(
            unmatched_errors,
            new_loads,
            "started_at",
            EARLIEST_ERROR_SECONDS,
            LATEST_ERROR_SECONDS,
        )
        candidate_loads = _read_nearby_partitions(
            seen_loads,
            new_errors,
            "occurred_at",
            -LATEST_ERROR_SECONDS,
            -EARLIEST_ERROR_SECONDS,
        )
        with spooled(
            _join_page_context(new_errors, candidate_loads).unionByName(
                _join_page_context(pending_errors, new_loads)
            )
        ) as matched_df:
            output_table.insert_missing(matched_df, ["error_id"])
            unmatched_errors.insert_missing(
                new_errors.join(matched_df, "error_id", "left_anti"), ["error_id"]
            )

    unmatched_errors.create_if_absent(errors.schema)
    output_table.create_if_absent(
        _select_context_columns(errors.join(loads, "load_id")).schema
    )
    combined_df = errors.unionByName(loads, allowMissingColumns=True).where(
        "load_id IS NOT NULL"
    )
    return start_stream(combined_df, output_table, write_batch, interval)


def _read_nearby_partitions(
    table: Table, df: DataFrame, timestamp_col: str, *offsets_seconds: int
) -> DataFrame:
    """Read the partitions for the UTC dates of `timestamp_col` in `df`, shifted by each of `offsets_seconds`."""
    days = [
        utc_date(from_micros(try_add(unix_micros(timestamp_col), lit(offset * SECOND))))
        for offset in offsets_seconds
    ]
    return table.read(
        table.partitions_of(df.select(explode(array(*days)).alias(EVENT_DAY)))
    )


def _join_page_context(errors: DataFrame, loads: DataFrame) -> DataFrame:
    return _select_context_columns(
        skew_join(errors.drop(EVENT_DAY), loads, ["load_id"])
    )


def _select_context_columns(joined_df: DataFrame) -> DataFrame:
    elapsed = seconds_between(unix_micros("started_at"), unix_micros("occurred_at"))
    in_range_df = joined_df.where(
        elapsed.between(EARLIEST_ERROR_SECONDS, LATEST_ERROR_SECONDS)
    )
    columns = [
        "error_id",
        "load_id",
        "occurred_at",
        *PAGE_CONTEXT,
        elapsed.alias("seconds_since_load"),
    ]
    return with_event_day(in_range_df.select(*columns), "occurred_at")


def query_stream_request_error_alerts(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Stream the browser calls into the alerts table and return it."""
    target = target or Warehouse.scratch(spark)
    start_request_error_alerts(
        stream_table(spark, sf_dir, "browser_calls"), target
    ).awaitTermination()
    return alerts_table(target).read().drop(EVENT_DAY)


def query_stream_latest_vitals(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Stream the vitals reports into the table of latest values and return it."""
    target = target or Warehouse.scratch(spark)
    start_latest_vitals(
        stream_table(spark, sf_dir, "vitals_reports"), target
    ).awaitTermination()
    return latest_vitals_table(target).read().drop("first_reported_on")


def query_stream_errors_with_page_context(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Join the error stream to the page-load stream and return the stored rows."""
    target = target or Warehouse.scratch(spark)
    errors = stream_table(spark, sf_dir, "browser_errors")
    loads = stream_table(spark, sf_dir, "page_loads")
    start_errors_with_page_context(errors, loads, target).awaitTermination()
    return errors_in_context_table(target).read().drop(EVENT_DAY)
