"""Ingest JSON Lines dumps of the export into typed shards and quarantine bad records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    isnull,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)

from clickloom.functions.params import int_param
from clickloom.functions.strict_json import with_json_fields
from clickloom.functions.times import LAST_MICROS, as_utc, event_date
from clickloom.plans.export.shards import split_by_shard_ranges, shard_table
from clickloom.scratch import spooled
from clickloom.sources.inputs import read_table, spread
from clickloom.sources.schemas import EXPORT_SCHEMA
from clickloom.sources.warehouse import Table, Warehouse

OK = "ok"
INVALID = "invalid"
MALFORMED = "malformed"

_DUMPED_COLUMNS = {
    name: data_type
    for name, data_type in EXPORT_SCHEMA.items()
    if name not in ("table_suffix", "loaded_at")
}


def _shard_from_file_name() -> Column:
    """Extract the shard name from a file name such as 'events_20240301-000001.json'."""
    pattern = r"(?s)events_(.*)-"
    return when(
        col("file_name").rlike(pattern), regexp_extract("file_name", pattern, 1)
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the export columns and add its `status` and shard.

    The parsed columns are only meaningful when the status is ok. A line is malformed unless it is exactly one JSON
    object. It is invalid unless it has an event name, a valid date and a timestamp since the Unix epoch, and its
    array and struct fields have the expected shape. Unknown fields are ignored.
    """
    parsed = with_json_fields(lines, "line_text", "event", _DUMPED_COLUMNS).select(
        "*", "event.*"
    )
    has_valid_time = event_date().isNotNull() & col("event_timestamp").between(
        0, LAST_MICROS
    )
    is_valid = (col("event_name") != "") & has_valid_time & col("fits")
    status = when(isnull("event"), MALFORMED).when(is_valid, OK).otherwise(INVALID)
    return parsed.withColumns(
        {"status": status, "table_suffix": _shard_from_file_name()}
    ).drop("event", "fits")


def ingest_export_lines(
    lines: DataFrame, target: Warehouse, run_time: datetime
) -> tuple[Table, Table]:
    """Upsert valid lines into the events table and the rest into the quarantine table, and return both tables.

    Both tables record each row's source file. Reloading a file replaces its rows without affecting other files.
    """
    events = shard_table(target, "events_ingested")
    quarantine = shard_table(target, "quarantined_lines")
    is_ok = col("status") == OK
    audit_columns = {
        "loaded_at": lit(as_utc(run_time)),
        "line_text": when(~is_ok, col("line_text")),
    }
    with spooled(parse_export_lines(lines).withColumns(audit_columns)) as parsed:
        loaded_files = parsed.select("table_suffix", "file_name").distinct()
        valid_lines = parsed.where(is_ok).select(*EXPORT_SCHEMA, "file_name", "line_id")
        rejected_lines = parsed.where(~is_ok).select(
            "table_suffix", "file_name", "line_id", "status", "line_text"
        )
        events.upsert(
            split_by_shard_ranges(valid_lines), ["file_name"], replacing=loaded_files
        )
        quarantine.upsert(rejected_lines, ["file_name"], replacing=loaded_files)
    return events, quarantine


def query_export_json_ingest(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Ingest the dump lines and return each line's outcome, read back from the output tables."""
    target = target or Warehouse.scratch(spark)
    lines = spread(read_table(spark, sf_dir, "export_lines"), "file_name")
    events, quarantine = ingest_export_lines(lines, target, datetime.now(UTC))
    lineage_columns = ["line_id", _shard_from_file_name().alias("table_suffix")]
    loaded = events.read().select(
        *lineage_columns,
        lit(OK).alias("status"),
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        int_param("ga_session_id").alias("ga_session_id"),
        zeroifnull(array_size("event_params")).alias("param_count"),
    )
    return loaded.unionByName(
        quarantine.read().select(*lineage_columns, "status"), allowMissingColumns=True
    )
