"""Build a fact table of vitals, errors and requests per page load from the four browser telemetry tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from clickloom.events import SESSION_KEYS, VITALS
from clickloom.functions.values import finite_or_null
from clickloom.operators.joins import skew_join, union_all
from clickloom.plans.errors.calls import has_failed, is_request
from clickloom.plans.event_tables import EVENT_DAY, with_event_day
from clickloom.scratch import spooled
from clickloom.sources.inputs import read_table
from clickloom.sources.warehouse import Table, Warehouse

INPUT_TABLES = ("page_loads", "vitals_reports", "browser_errors", "browser_calls")
_LOAD_COLUMNS = [
    "load_id",
    "started_at",
    *SESSION_KEYS,
    "page_location",
    "page_type",
    "device_category",
]
# Maps each count column to the capture kinds it includes.
_COUNTS = {
    "resource_errors": ["resource"],
    "script_errors": ["script"],
    "console_errors": ["console"],
    "requests": ["request", "failed request"],
    "failed_requests": ["failed request"],
}


def page_load_fact_tables(target: Warehouse) -> tuple[Table, Table]:
    """Return the fact table, partitioned by page load start date (UTC), and the table of orphaned captures."""
    return target.table("page_load_facts", EVENT_DAY), target.table(
        "captures_without_load", "source_table"
    )


def build_page_load_facts(
    loads: DataFrame,
    reports: DataFrame,
    errors: DataFrame,
    calls: DataFrame,
    target: Warehouse,
) -> Table:
    """Create or replace both `page_load_fact_tables` and return the fact table.

    Captures are deduplicated and joined to page loads on `load_id`, regardless of their timestamps. Each vital is
    the maximum finite value reported, or null. Errors with a node name are resource errors; the rest are script
    errors. Page loads without captures have counts of 0.
    """
    fact_table, orphan_table = page_load_fact_tables(target)
    kind = col("kind")
    with spooled(_deduplicate_captures(reports, errors, calls)) as captures:
        load_metrics = captures.groupBy("load_id").agg(
            *[
                F.max(when(kind == vital, col("value"))).alias(vital.lower())
                for vital in VITALS
            ],
            *[
                count_if(kind.isin(kinds)).alias(name)
                for name, kinds in _COUNTS.items()
            ],
        )
        facts = (
            loads.select(*_LOAD_COLUMNS)
            .join(load_metrics, "load_id", "left")
            .fillna(0, list(_COUNTS))
        )
        fact_table.overwrite(with_event_day(facts, "started_at"))
        unmatched_captures = skew_join(
            captures, loads.select("load_id"), ["load_id"], "left_anti"
        )
        orphan_table.overwrite(
            unmatched_captures.select("source_table", "capture_id", "load_id")
        )
    return fact_table


def _deduplicate_captures(
    reports: DataFrame, errors: DataFrame, calls: DataFrame
) -> DataFrame:
    """Union and deduplicate the captures, projecting only the required columns before the shuffle."""

    def project_captures(
        df: DataFrame, source_table: str, id_column: str, kind: Column, value: Column
    ) -> DataFrame:
        columns = {
            "source_table": lit(source_table),
            "capture_id": col(id_column),
            "kind": kind,
            "value": value,
        }
        return df.select(
            "load_id", *[column.alias(name) for name, column in columns.items()]
        )

    vital_kind = when(col("metric_name").isin(*VITALS), col("metric_name"))
    error_kind = when(col("node_name") != "", "resource").otherwise("script")
    request_kind = when(has_failed(), "failed request").otherwise("request")
    call_kind = when(col("transport") == "console", "console").when(
        is_request(), request_kind
    )
    parts = [
        project_captures(
            reports,
            "vitals_reports",
            "report_id",
            vital_kind,
            finite_or_null(col("metric_value")),
        ),
        project_captures(errors, "browser_errors", "error_id", error_kind, lit(None)),
        project_captures(calls, "browser_calls", "call_id", call_kind, lit(None)),
    ]
    return union_all(parts).distinct()


def query_page_load_facts(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the table of page loads with their vitals, errors and requests, and return it."""
    target = target or Warehouse.scratch(spark)
    inputs = [read_table(spark, sf_dir, table) for table in INPUT_TABLES]
    return build_page_load_facts(*inputs, target).read().drop(EVENT_DAY)
