"""Streaming jobs for the warehouse audit log, consumed from a broker with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    count_if,
    isnotnull,
    left,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.events import has_event_name
from clickloom.functions.strict_json import with_json_fields
from clickloom.plans.event_tables import EVENT_DAY, with_event_day
from clickloom.plans.export.shards import split_by_shard_ranges, shard_table
from clickloom.sources.inputs import read_shards, shard_names, stream_table, table_path
from clickloom.sources.warehouse import Table, Warehouse
from clickloom.streaming.runner import start_stream

_DAILY_SHARD_PATTERN = r"/tables/events_([0-9]{8})\z"


def with_resource_name(messages: DataFrame) -> DataFrame:
    """Add `resource_name` from the message body: 'unknown' if missing, or null if the body is not a JSON object."""
    parsed_df = with_json_fields(
        messages, "body", "entry", {"protoPayload.resourceName": "string"}
    )
    resource_name = when(
        isnotnull("entry"), coalesce("entry.resourceName", lit("unknown"))
    )
    return parsed_df.withColumn("resource_name", resource_name).drop("entry")


def notification_tables(target: Warehouse) -> tuple[Table, Table]:
    """Return the webhook outbox table and the dead-letter table for rejected messages."""
    return target.table("webhook_outbox", EVENT_DAY), target.table(
        "rejected_messages", EVENT_DAY
    )


def start_resource_notifications(
    messages: DataFrame,
    target: Warehouse,
    webhook: str,
    site_id: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write one webhook request per message to the outbox, for a downstream consumer to send.

    Messages that are not JSON objects go to the dead-letter table with their bodies and do not fail the stream.
    The resource name is appended to the URL without URL encoding.
    """
    outbox_table, dead_letter_table = notification_tables(target)
    request_url = concat(lit(f"{webhook}?id={site_id}&rn="), "resource_name").alias(
        "request_url"
    )
    common_cols = ["message_id", "published_at", EVENT_DAY]

    def route_messages(df: DataFrame) -> list[tuple[Table, DataFrame]]:
        return [
            (
                outbox_table,
                df.where("resource_name IS NOT NULL").select(
                    *common_cols, "resource_name", request_url
                ),
            ),
            (
                dead_letter_table,
                df.where("resource_name IS NULL").select(*common_cols, "body"),
            ),
        ]

    def write_batch(batch_df: DataFrame) -> None:
        for table, df in route_messages(batch_df):
            table.insert_missing(df, ["message_id"])

    parsed_df = with_event_day(with_resource_name(messages), "published_at")
    for table, df in route_messages(parsed_df):
        table.create_if_absent(df.schema)
    return start_stream(parsed_df, outbox_table, write_batch, interval)


def reload_tables(target: Warehouse) -> tuple[Table, Table]:
    """Return the local replica of the export and the log of notifications that triggered its reloads."""
    return shard_table(target, "events_copy"), target.table(
        "shard_announcements", "shard_month", rebalance=False
    )


def start_shard_reload(
    messages: DataFrame,
    export_path: str,
    target: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite a daily shard in the replica whenever a message reports that it was written to `export_path`.

    Shards are rewritten when late events arrive, so each batch re-reads the export.
    """
    replica_table, log_table = reload_tables(target)
    shard = regexp_extract("resource_name", _DAILY_SHARD_PATTERN, 1)
    parsed_df = with_resource_name(messages).select(
        "message_id",
        "published_at",
        shard.alias("table_suffix"),
        left(shard, lit(6)).alias("shard_month"),
    )

    def write_batch(batch_df: DataFrame) -> None:
        notifications = batch_df.where("table_suffix != ''")
        if shards := shard_names(notifications):
            replica_table.overwrite_partitions(
                split_by_shard_ranges(read_shards(target.spark, export_path, shards)),
                clearing=shards,
            )
            log_table.insert_missing(notifications, ["message_id"])

    replica_table.create_if_absent(read_shards(target.spark, export_path, []).schema)
    log_table.create_if_absent(parsed_df.schema)
    return start_stream(parsed_df, replica_table, write_batch, interval)


def reload_status(target: Warehouse) -> DataFrame:
    """Return notification statistics and replicated event and exception counts for each notified shard."""
    replica_table, log_table = reload_tables(target)
    notification_stats = (
        log_table.read()
        .groupBy("table_suffix")
        .agg(
            count("*").alias("notifications"),
            F.max("published_at").alias("last_notified_at"),
        )
    )
    replica_stats = (
        replica_table.read()
        .groupBy("table_suffix")
        .agg(
            count("*").alias("event_count"),
            count_if(has_event_name("exception")).alias("exception_count"),
        )
    )
    return notification_stats.join(replica_stats, "table_suffix", "left").fillna(0)


def query_resource_notifications(
    spark: SparkSession,
    sf_dir: str,
    webhook: str = "https://hooks.example/notify",
    site_id: str = "site1",
    target: Warehouse | None = None,
) -> DataFrame:
    """Stream the log messages into the outbox and return each message's processing status."""
    target = target or Warehouse.scratch(spark)
    messages = stream_table(spark, sf_dir, "log_messages")
    start_resource_notifications(messages, target, webhook, site_id).awaitTermination()
    outbox_table, dead_letter_table = notification_tables(target)
    processed_df = outbox_table.read().unionByName(
        dead_letter_table.read(), allowMissingColumns=True
    )
    return processed_df.selectExpr(
        "message_id",
        "request_url IS NULL AS is_rejected",
        "resource_name",
        "request_url",
    )


def query_notified_shard_reload(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Stream the log messages, reload the shards they reference, and return each shard's status."""
    target = target or Warehouse.scratch(spark)
    messages = stream_table(spark, sf_dir, "log_messages")
    start_shard_reload(
        messages, table_path(sf_dir, "export_events"), target
    ).awaitTermination()
    return reload_status(target)
