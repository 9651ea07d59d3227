"""Scheduled build of the four report tables."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clickloom.functions.times import as_utc
from clickloom.operators.joins import union_all
from clickloom.plans.errors.table import build_website_errors, errors_table
from clickloom.plans.pages.missing import build_missing_pages, missing_pages_table
from clickloom.plans.sessions.table import build_sessions, sessions_table
from clickloom.plans.vitals.summary import build_web_vitals_summary, vitals_table
from clickloom.sources.inputs import read_validated_export, table_path
from clickloom.sources.warehouse import Warehouse

# Table name -> (table accessor, build function, timestamp column used to measure data freshness).
REPORT_TABLES = {
    "user_sessions": (sessions_table, build_sessions, "session_end_timestamp"),
    "web_vitals_summary": (vitals_table, build_web_vitals_summary, "event_timestamp"),
    "missing_pages": (missing_pages_table, build_missing_pages, "event_timestamp"),
    "website_errors": (errors_table, build_website_errors, "event_timestamp"),
}


def build_report_tables(
    source: str,
    target: Warehouse,
    run_time: datetime,
    tables: Sequence[str] = tuple(REPORT_TABLES),
) -> list[str]:
    """Build `tables` from the export at `source` and return the names of the tables that were built.

    Each table records its run time on completion, so retrying an interrupted run with the same `run_time`
    skips the completed tables.
    """
    return replace_report_tables(
        read_validated_export(target.spark, source), target, run_time, tables
    )


def replace_report_tables(
    events: DataFrame,
    target: Warehouse,
    run_time: datetime,
    tables: Sequence[str] = tuple(REPORT_TABLES),
) -> list[str]:
    """Build `tables` from `events`, as in `build_report_tables`. A table is replaced only once its build completes.

    Tables are built concurrently to use cores that would otherwise sit idle at the end of a stage or during a
    commit. If one build fails, the others run to completion before its exception is raised.
    """
    pending_builds = {}
    for name in tables:
        open_table, build, _ = REPORT_TABLES[name]
        if (
            open_table(target).properties.get("run_time")
            != as_utc(run_time).isoformat()
        ):
            pending_builds[name] = inheritable_thread_target(target.spark)(build)
    with ThreadPoolExecutor(len(REPORT_TABLES)) as pool:
        for future in [
            pool.submit(build, events, target, run_time)
            for build in pending_builds.values()
        ]:
            future.result()
    return list(pending_builds)


def report_table_inventory(
    target: Warehouse, tables: Sequence[str] = tuple(REPORT_TABLES)
) -> DataFrame:
    """Return the row count, latest timestamp and `last_updated` (if present) for each partition of `tables`."""
    partition_stats = []
    for name in tables:
        open_table, _, time_column = REPORT_TABLES[name]
        table = open_table(target)
        df = table.read()
        last_updated = (
            F.max("last_updated")
            if "last_updated" in df.columns
            else lit(None).cast("timestamp")
        )
        partition_stats.append(
            df.groupBy(
                lit(name).alias("table_name"),
                col(table.partition_by).alias("partition_date"),
            ).agg(
                count("*").alias("row_count"),
                F.max(time_column).alias("latest_timestamp"),
                last_updated.alias("last_updated"),
            )
        )
    return union_all(partition_stats)


def query_scheduled_table_build(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build two of the tables, resume the run to build the rest, and return the partition inventory."""
    target = target or Warehouse.scratch(spark)
    source = table_path(sf_dir, "export_events")
    run_time = datetime.now(UTC)
    build_report_tables(source, target, run_time, list(REPORT_TABLES)[:2])
    build_report_tables(source, target, run_time)
    return report_table_inventory(target).drop("last_updated")
