"""Requests, beacons and console errors captured on pages. Rows with the same `call_id` are exact duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from clickloom.functions.times import utc_date
from clickloom.functions.urls import normalize_endpoint
from clickloom.sources.inputs import read_table

# The ready state of a completed XHR, and the maximum beacon size (in characters) that the collector accepts.
XHR_FINISHED = 4
MAX_BEACON_SIZE = 16_384


def is_request() -> Column:
    """Return whether the call is a fetch or a completed XHR."""
    return expr(
        f"transport = 'fetch' OR (transport = 'xhr' AND ready_state = {XHR_FINISHED})"
    )


def _is_rejected() -> Column:
    return expr("transport = 'fetch' AND rejected IS TRUE")


def is_unanswered() -> Column:
    """Return whether a request got no response; never null. Status 0 indicates this for XHR, but not for fetch."""
    return _is_rejected() | expr("transport = 'xhr' AND status <=> 0")


def has_failed() -> Column:
    """Return whether a request got no response or an HTTP error status; never null."""
    return is_unanswered() | expr("(status >= 400) IS TRUE")


def classify_request_errors(calls: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one exception record per failed request or console error, passing through `extra_cols`."""
    is_console = col("transport") == "console"

    def format_value(column: str) -> Column:
        return coalesce(col(column).cast("string"), lit("undefined"))

    def build_error(
        error_type: str, message: Column, filename: Column, *description_parts: Column
    ) -> Column:
        return struct(
            lit(error_type).alias("error_type"),
            message.cast("string").alias("error_message"),
            filename.cast("string").alias("error_filename"),
            concat_ws(": ", *description_parts).alias("description"),
        )

    label = when(col("transport") == "xhr", "XMLHttpRequest Response").otherwise(
        "Fetch Response"
    )
    console_error = build_error(
        "console",
        format_value("message"),
        lit(None),
        lit("Console"),
        format_value("message"),
    )
    fetch_error = build_error(
        "network",
        col("message"),
        col("request_url"),
        lit("Fetch Error"),
        format_value("message"),
    )
    http_error = build_error(
        "network",
        col("status"),
        col("response_url"),
        label,
        format_value("status"),
        format_value("response_url"),
    )
    error = (
        when(is_console, console_error)
        .when(_is_rejected(), fetch_error)
        .otherwise(http_error)
    )
    return (
        calls.where(is_console | (is_request() & has_failed()))
        .withColumn("error", error)
        .select("call_id", *extra_cols, "error.*", lit(False).alias("fatal"))
        .dropDuplicates(["call_id"])
    )


def request_failure_rates(calls: DataFrame) -> DataFrame:
    """Compute failure counts by type, the failure rate and the number of affected page loads per endpoint."""
    failure_types = ("unanswered", "client_errors", "server_errors")
    outcome = (
        when(is_unanswered(), "unanswered")
        .when(col("status") >= 500, "server_errors")
        .when(col("status") >= 400, "client_errors")
    )
    requests = (
        calls.where(is_request())
        .select(
            "call_id",
            "load_id",
            normalize_endpoint(col("request_url")).alias("endpoint"),
            outcome.alias("failure"),
        )
        .distinct()
    )
    return requests.groupBy("endpoint").agg(
        count("*").alias("requests"),
        *[
            count_if(col("failure") == failure_type).alias(failure_type)
            for failure_type in failure_types
        ],
        (count("failure") / count("*")).alias("failure_rate"),
        count_distinct(when(col("failure").isNotNull(), col("load_id"))).alias(
            "failing_loads"
        ),
    )


def beacon_size_audit(calls: DataFrame, page_loads: DataFrame) -> DataFrame:
    """Aggregate beacons by day and page type, counting the oversized ones that the collector drops."""
    size = zeroifnull("body_size").alias("size")
    beacons = (
        calls.where("transport = 'beacon'")
        .select("call_id", "load_id", utc_date("occurred_at").alias("call_date"), size)
        .distinct()
    )
    # Pre-aggregate so the join input has one row per page load and day, regardless of beacon volume.
    load_stats = beacons.groupBy("load_id", "call_date").agg(
        count("*").alias("beacons"),
        count_if(col("size") > MAX_BEACON_SIZE).alias("oversized"),
        F.sum("size").alias("total_size"),
        F.max("size").alias("max_size"),
    )
    return (
        load_stats.join(page_loads, "load_id", "left")
        .groupBy("call_date", "page_type")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("beacons", "oversized", "total_size")
            ],
            F.max("max_size").alias("max_size"),
            count(when(col("oversized") > 0, col("load_id"))).alias("affected_loads"),
        )
    )


def query_classify_request_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return failed requests and console errors as exception records."""
    return classify_request_errors(read_table(spark, sf_dir, "browser_calls"))


def query_request_failure_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return request failure rates by endpoint."""
    return request_failure_rates(read_table(spark, sf_dir, "browser_calls"))


def query_beacon_size_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report oversized analytics beacons by day and page type."""
    return beacon_size_audit(
        read_table(spark, sf_dir, "browser_calls"),
        read_table(spark, sf_dir, "page_loads"),
    )
