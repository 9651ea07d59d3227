"""Convert first-party telemetry to the export schema so the table jobs can read it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    current_timestamp,
    date_format,
    from_json,
    lit,
    struct,
    unix_micros,
    when,
)

from clickloom.functions.times import date_in_zone
from clickloom.operators.joins import HotKeys, skew_join
from clickloom.plans.errors.calls import classify_request_errors
from clickloom.plans.errors.capture import normalize_browser_errors
from clickloom.plans.errors.table import ERROR_PARAMS, website_errors
from clickloom.plans.export.shards import write_shards
from clickloom.sources.inputs import read_table
from clickloom.sources.schemas import EXPORT_SCHEMA
from clickloom.sources.warehouse import Warehouse

# Time zone used to derive shard dates.
SITE_TIMEZONE = "+10:00"

_SLOT_TYPES = {
    "string_value": "string",
    "int_value": "bigint",
    "double_value": "double",
}
_PAGE_PARAMS = {
    "ga_session_id": "int_value",
    "page_location": "string_value",
    "page_type": "string_value",
}


def _build_param_array(param_fields: dict[str, str]) -> Column:
    """Build a parameter array from a mapping of column names to typed value fields, omitting null values."""

    def build_entry(key: str, value_field: str) -> Column:
        values = [
            when(lit(field == value_field), col(key)).cast(dtype).alias(field)
            for field, dtype in _SLOT_TYPES.items()
        ]
        return when(
            col(key).isNotNull(),
            struct(lit(key).alias("key"), struct(*values).alias("value")),
        )

    return array_compact(
        array(*[build_entry(key, field) for key, field in param_fields.items()])
    )


def _to_export_schema(
    records: DataFrame,
    timestamp_col: str,
    param_fields: dict[str, str],
    timezone: str,
    *extra_cols: str
) -> DataFrame:
    """Project records already joined to their page loads onto the export schema, filling missing fields with null."""
    shard_date = date_format(date_in_zone(timestamp_col, timezone), "yyyyMMdd")
    column_exprs = {
        "event_name": col("event_name"),
        "event_timestamp": unix_micros(timestamp_col),
        "event_date": shard_date,
        "user_pseudo_id": col("user_pseudo_id"),
        "event_params": _build_param_array(_PAGE_PARAMS | param_fields),
        "device": from_json(lit("{}"), EXPORT_SCHEMA["device"]).withField(
            "category", col("device_category")
        ),
        "table_suffix": shard_date,
        "loaded_at": current_timestamp(),
    }
    columns = [
        column_exprs.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in EXPORT_SCHEMA.items()
    ]
    return records.select(*columns, *extra_cols)


def vitals_to_export_events(
    reports: DataFrame, page_loads: DataFrame, timezone: str = SITE_TIMEZONE
) -> DataFrame:
    """Return one export event per vitals report, with its `report_id`. Reports with no matching page load are kept."""
    hot_keys = HotKeys.find(reports, ["load_id"])
    renamed = reports.withColumnsRenamed(
        {"metric_name": "event_name", "rating": "metric_rating"}
    )
    joined = skew_join(
        renamed.dropDuplicates(["report_id"]), page_loads, ["load_id"], "left", hot_keys
    )
    param_fields = {
        "metric_id": "string_value",
        "metric_value": "double_value",
        "metric_delta": "double_value",
        "metric_rating": "string_value",
    }
    return _to_export_schema(joined, "reported_at", param_fields, timezone, "report_id")


def errors_to_export_events(
    captures: DataFrame,
    calls: DataFrame,
    page_loads: DataFrame,
    timezone: str = SITE_TIMEZONE,
) -> DataFrame:
    """Return one exception event per listener capture, failed request or console error, with `error_id` or `call_id`.

    All error parameters are stored in `string_value`, the field that the error table reads.
    """
    context_cols = ("load_id", "occurred_at")
    records = normalize_browser_errors(captures, *context_cols).unionByName(
        classify_request_errors(calls, *context_cols), allowMissingColumns=True
    )
    hot_keys = HotKeys.find(
        captures.select("load_id").union(calls.select("load_id")), ["load_id"]
    )
    exceptions = skew_join(
        records, page_loads, ["load_id"], "left", hot_keys
    ).withColumn("event_name", lit("exception"))
    param_fields = dict.fromkeys(
        (*ERROR_PARAMS, "description", "fatal"), "string_value"
    )
    return _to_export_schema(
        exceptions, "occurred_at", param_fields, timezone, "error_id", "call_id"
    )


def query_vitals_to_export_events(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the vitals reports as export shards and read them back."""
    target = target or Warehouse.scratch(spark)
    reports = read_table(spark, sf_dir, "vitals_reports")
    page_loads = read_table(spark, sf_dir, "page_loads")
    events = vitals_to_export_events(reports, page_loads)
    stored_events = write_shards(
        events, target, "collected_vitals", rebalance=True
    ).read()
    return stored_events.select(
        "report_id",
        "event_name",
        "event_timestamp",
        "event_date",
        "user_pseudo_id",
        "event_params",
    )


def query_collected_website_errors(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write captured browser errors as export shards and return the corresponding error table rows."""
    target = target or Warehouse.scratch(spark)
    events = errors_to_export_events(
        *[
            read_table(spark, sf_dir, table)
            for table in ("browser_errors", "browser_calls", "page_loads")
        ]
    )
    return website_errors(
        write_shards(events, target, "collected_errors", rebalance=True).read()
    )
