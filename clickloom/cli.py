"""Build and maintain web analytics tables, and run streaming jobs and named queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.times import as_utc, event_date
from clickloom.plans.build import REPORT_TABLES, build_report_tables
from clickloom.plans.errors.table import merge_errors, merge_errors_once
from clickloom.plans.export.ingest import ingest_export_lines
from clickloom.plans.export.shards import (
    deduplicate_export,
    reconcile_intraday,
    shard_table,
)
from clickloom.plans.export.validation import validate_export, validation_report
from clickloom.plans.pages.load_facts import INPUT_TABLES, build_page_load_facts
from clickloom.plans.sessions.table import (
    expire_partitions,
    refresh_sessions,
    sessions_table,
    set_retention,
    upsert_sessions,
)
from clickloom.plans.visitors.erasure import erase_accounts
from clickloom.registry import named_queries
from clickloom.session import build_session
from clickloom.sources.inputs import (
    read_validated_export,
    read_dump_lines,
    read_events,
    read_table,
    stream_table,
    table_path,
)
from clickloom.sources.warehouse import Warehouse
from clickloom.streaming import browser, events, notifications

# Streaming jobs that need no job-specific arguments besides their input tables.
_STREAMING_JOBS = {
    "website-errors": (events.start_website_errors, ["export_events"]),
    "user-sessions": (events.start_user_sessions, ["export_events"]),
    "hourly-traffic": (events.start_hourly_traffic, ["export_events"]),
    "request-error-alerts": (browser.start_request_error_alerts, ["browser_calls"]),
    "latest-vitals": (browser.start_latest_vitals, ["vitals_reports"]),
    "errors-with-page-context": (
        browser.start_errors_with_page_context,
        ["browser_errors", "page_loads"],
    ),
}


def _get_target_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.target, args.namespace)


def _read_export(
    spark: SparkSession, args: argparse.Namespace, needs_load_times: bool = False
) -> DataFrame:
    return read_validated_export(
        spark, args.source, optional=[] if needs_load_times else ["loaded_at"]
    )


def _build_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the four report tables. Rerun with the same run time to resume an interrupted run."""
    built_tables = build_report_tables(
        args.source, _get_target_warehouse(spark, args), args.run_time, args.tables
    )
    print(
        f"run {as_utc(args.run_time).isoformat()} built: {', '.join(built_tables) or 'nothing, all were complete'}"
    )


def _refresh_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the most recent days of the sessions table and append new ones."""
    source_df = _read_export(spark, args)
    target = _get_target_warehouse(spark, args)
    refresh_sessions(
        source_df, target, args.run_time, args.lookback_days, args.first_load_days
    )


def _upsert_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute and upsert only the sessions with new events since the last run."""
    upsert_sessions(
        _read_export(spark, args, needs_load_times=True),
        _get_target_warehouse(spark, args),
        args.run_time,
    )


def _apply_session_retention(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set the retention period of the sessions table and drop expired partitions."""
    table = sessions_table(_get_target_warehouse(spark, args))
    if not table.exists:
        raise SystemExit(f"there is no sessions table in {args.target}")
    set_retention(table, args.days)
    print(f"dropped {len(expire_partitions(table, as_utc(args.run_time).date()))} days")


def _merge_errors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert exception events from recent shards into the error table."""
    merge_fn = merge_errors_once if args.once else merge_errors
    merge_fn(
        _read_export(spark, args),
        _get_target_warehouse(spark, args),
        args.run_time,
        args.lookback_days,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load JSON Lines dumps into typed shards and quarantine invalid lines."""
    ingest_export_lines(
        read_dump_lines(spark, args.source),
        _get_target_warehouse(spark, args),
        args.run_time,
    )


def _deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a deduplicated copy of the export."""
    report_df = deduplicate_export(
        _read_export(spark, args, needs_load_times=True),
        _get_target_warehouse(spark, args),
    )
    report_df.groupBy().sum("kept_rows", "removed_rows").show()


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the export with one shard per day, preferring daily shards over intraday ones."""
    report_df = reconcile_intraday(
        _read_export(spark, args), _get_target_warehouse(spark, args)
    )
    report_df.groupBy().sum("kept_events", "dropped_events").show()


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the export's valid events and quarantine invalid ones with their validation errors."""
    target = _get_target_warehouse(spark, args)
    validate_export(_read_export(spark, args), target)
    validation_report(target).groupBy("faults").sum("event_count").show(truncate=False)


def _build_page_load_facts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a fact table with one row per page load from browser telemetry."""
    build_page_load_facts(
        *[read_table(spark, args.source, table) for table in INPUT_TABLES],
        _get_target_warehouse(spark, args),
    )


def _erase_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase accounts from a copy of the export and from the sessions and vitals tables in the same warehouse."""
    export_table = shard_table(_get_target_warehouse(spark, args), args.export_table)
    if not export_table.exists:
        raise SystemExit(f"there is no table {args.export_table} in {args.target}")
    erase_accounts(
        spark.read.text(args.source).toDF("user_id"), export_table, args.run_time
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates its table as new files arrive."""
    start_stream, tables = _STREAMING_JOBS[args.name]
    input_dfs = [stream_table(spark, args.source, table) for table in tables]
    options = {"max_lateness": args.max_lateness} if args.max_lateness else {}
    if not options.keys() <= inspect.signature(start_stream).parameters.keys():
        raise SystemExit(
            f"the stream {args.name} has no state that a lateness limit could free"
        )
    start_stream(
        *input_dfs, _get_target_warehouse(spark, args), args.interval, **options
    ).awaitTermination()


def _enqueue_webhooks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enqueue one webhook call per log message in an outbox."""
    messages_df = stream_table(spark, args.source, "log_messages")
    target = _get_target_warehouse(spark, args)
    query = notifications.start_resource_notifications(
        messages_df, target, args.webhook, args.site_id, args.interval
    )
    query.awaitTermination()


def _reload_shards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload each daily shard reported by a log message."""
    messages_df = stream_table(spark, args.source, "log_messages")
    export_path = table_path(args.source, "export_events")
    notifications.start_shard_reload(
        messages_df, export_path, _get_target_warehouse(spark, args), args.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query and either show its first rows or write the full result."""
    query = named_queries()[args.name]
    with Warehouse.temporary(spark) as temp_warehouse:
        result_df = query(
            spark,
            args.source,
            **_build_query_options(spark, args, query, temp_warehouse),
        )
        if args.output:
            result_df.write.format(args.format).option("header", True).save(args.output)
        else:
            result_df.show(truncate=60)


def _build_query_options(
    spark: SparkSession,
    args: argparse.Namespace,
    query: Callable,
    temp_warehouse: Warehouse,
) -> dict:
    """Map CLI flags to a query's date, time and warehouse arguments. Its default dates suit only the sample tables."""
    options_by_type = {
        date: ("--date", args.date),
        datetime: ("--run-time", args.run_time and args.run_time[-1]),
        Sequence[datetime]: ("--run-time", args.run_time),
        Warehouse
        | None: (
            "--target",
            _get_target_warehouse(spark, args) if args.target else temp_warehouse,
        ),
    }
    unused_flags = {
        "--date": args.date,
        "--run-time": args.run_time,
        "--target": args.target,
    }
    options = {}
    for name, parameter in inspect.signature(query).parameters.items():
        if parameter.annotation in options_by_type:
            flag, options[name] = options_by_type[parameter.annotation]
            unused_flags.pop(flag)
            if options[name] is None:
                raise SystemExit(f"the query {args.name} needs {flag}")
    for flag, value in unused_flags.items():
        if value:
            raise SystemExit(f"the query {args.name} has no use for {flag}")
    if (
        args.date
        and read_events(spark, args.source).where(event_date() < args.date).isEmpty()
    ):
        raise SystemExit(
            f"there is nothing to learn from or report on: no event is dated before {args.date}"
        )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, source_help: str | None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if source_help:
            subparser.add_argument("--source", required=True, help=source_help)
        return subparser

    def add_write_command(
        name: str, handler: Callable, source_help: str | None
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, source_help)
        subparser.add_argument("--target", required=True, help="the warehouse folder")
        subparser.add_argument(
            "--namespace",
            help="its name in the catalog; by default derived from the folder",
        )
        return subparser

    def add_job_command(
        name: str,
        handler: Callable,
        source_help: str | None = "the export's file or folder",
    ) -> argparse.ArgumentParser:
        subparser = add_write_command(name, handler, source_help)
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="ISO 8601, in UTC unless it says",
        )
        return subparser

    def add_stream_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_write_command(name, handler, "the folder of input tables")
        subparser.add_argument(
            "--interval",
            help="such as '1 minute'; without it, work off what is there and end",
        )
        return subparser

    add_job_command("build", _build_reports).add_argument(
        "--tables", nargs="+", choices=REPORT_TABLES, default=list(REPORT_TABLES)
    )

    refresh_parser = add_job_command("refresh-sessions", _refresh_sessions)
    refresh_parser.add_argument("--lookback-days", type=int, default=2)
    refresh_parser.add_argument(
        "--first-load-days",
        type=int,
        help="fill an empty table from this many days only",
    )
    add_job_command("upsert-sessions", _upsert_sessions)
    retention_group = add_job_command(
        "retain-sessions", _apply_session_retention, None
    ).add_mutually_exclusive_group(required=True)
    retention_group.add_argument("--days", type=int)
    retention_group.add_argument("--forever", action="store_true")

    merge_parser = add_job_command("merge-errors", _merge_errors)
    merge_parser.add_argument("--lookback-days", type=int, default=2)
    merge_parser.add_argument(
        "--once", action="store_true", help="keep the table that holds each error once"
    )

    add_job_command("ingest", _ingest, "the dump files")
    add_write_command("deduplicate", _deduplicate, "the export's file or folder")
    add_write_command("reconcile", _reconcile, "the export's file or folder")
    add_write_command("validate", _validate, "the export's file or folder")
    add_write_command(
        "page-load-facts", _build_page_load_facts, "the folder of input tables"
    )
    erase_parser = add_job_command(
        "erase-accounts", _erase_accounts, "text files with one user id per line"
    )
    erase_parser.add_argument(
        "--export-table",
        required=True,
        help="the copy of the export, such as events_published",
    )

    stream_parser = add_stream_command("stream", _stream)
    stream_parser.add_argument("name", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--max-lateness",
        help="such as '10 days'; later rows are ignored, and older state is freed",
    )
    notify_parser = add_stream_command("notify", _enqueue_webhooks)
    notify_parser.add_argument("--webhook", required=True)
    notify_parser.add_argument("--site-id", required=True)
    add_stream_command("reload-shards", _reload_shards)

    query_parser = add_command("query", _run_query, "the folder of input tables")
    query_parser.add_argument("name", choices=named_queries(), metavar="name")
    query_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the first day that a model scores, or a scan's today",
    )
    query_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        nargs="+",
        help="the times of the runs to replay",
    )
    query_parser.add_argument(
        "--target",
        help="a warehouse folder for the query's tables; without it, they are not kept",
    )
    query_parser.add_argument(
        "--namespace",
        help="its name in the catalog; by default derived from the folder",
    )
    query_parser.add_argument("--output", help="a new folder for the whole result")
    query_parser.add_argument(
        "--format", choices=["parquet", "json", "csv"], default="parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in named_queries().items():
            print(f"{name:34}{query.__doc__}")
    else:
        args.run(SparkSession.getActiveSession() or build_session(), args)
