"""Validate events and quarantine those that would fail downstream table jobs or distort their results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    concat_ws,
    count,
    lit,
    when,
)

from clickloom.events import VITALS, has_event_name
from clickloom.functions.params import int_param, number_param, string_param
from clickloom.functions.times import event_date, event_time
from clickloom.functions.values import finite_or_null, non_empty
from clickloom.plans.export.shards import split_by_shard_ranges, shard_table
from clickloom.sources.inputs import read_events, shard_names
from clickloom.sources.warehouse import Table, Warehouse

NO_FAULT = "none"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def faults() -> Column:
    """Return an event's failed checks, comma-separated in this order, or `NO_FAULT`. Missing IDs and arrays pass.

    * `date`: the date is not a valid yyyyMMdd date, or the timestamp is outside the years 1 to 9999.
    * `repeated_key`: there is a duplicate key within the event parameters or within the user properties.
    * `session_id`: the session ID is present but is not an integer.
    * `engaged`: the engagement flag has only a string value, which is not a plain decimal number.
    * `vital`: a web vital event lacks a metric ID or a finite value.
    """
    checks = {
        "date": event_date().isNull() | event_time().isNull(),
        "repeated_key": _has_duplicate_keys("event_params")
        | _has_duplicate_keys("user_properties"),
        "session_id": array_contains("event_params.key", "ga_session_id")
        & int_param("ga_session_id").isNull(),
        "engaged": number_param("session_engaged").isNull()
        & ~string_param("session_engaged").rlike(_DECIMAL_PATTERN),
        "vital": has_event_name(*VITALS)
        & (
            string_param("metric_id").isNull()
            | finite_or_null(number_param("metric_value")).isNull()
        ),
    }
    failed_checks = concat_ws(
        ",", *[when(condition, name) for name, condition in checks.items()]
    )
    return coalesce(non_empty(failed_checks), lit(NO_FAULT))


def _has_duplicate_keys(array_column: str) -> Column:
    keys = array_compact(f"{array_column}.key")
    return array_size(array_distinct(keys)) < array_size(keys)


def validation_tables(target: Warehouse) -> tuple[Table, Table]:
    """Return the tables for valid events (readable as an export) and quarantined events (with their `faults`)."""
    return shard_table(target, "events_published"), shard_table(
        target, "events_quarantined"
    )


def validate_export(events: DataFrame, target: Warehouse) -> None:
    """Route each event to one of the `validation_tables`. Revalidating a shard overwrites its partition in both."""
    published, quarantined = validation_tables(target)
    shards = shard_names(events)
    events = split_by_shard_ranges(events)
    published.overwrite_partitions(events.where(faults() == NO_FAULT), clearing=shards)
    quarantined.overwrite_partitions(
        events.withColumn("faults", faults()).where(faults() != NO_FAULT),
        clearing=shards,
    )


def validation_report(target: Warehouse) -> DataFrame:
    """Count the stored events by shard, combination of failed checks and destination table."""
    published, quarantined = validation_tables(target)
    valid_events = published.read().withColumns(
        {"faults": lit(NO_FAULT), "destination": lit("published")}
    )
    all_events = valid_events.unionByName(
        quarantined.read().withColumn("destination", lit("quarantined"))
    )
    return all_events.groupBy("table_suffix", "faults", "destination").agg(
        count("*").alias("event_count")
    )


def query_export_event_validation(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish valid events, quarantine invalid ones, and return counts of both."""
    target = target or Warehouse.scratch(spark)
    validate_export(read_events(spark, sf_dir), target)
    return validation_report(target)
