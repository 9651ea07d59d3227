"""Start streaming queries that write to warehouse tables.

With a trigger `interval` such as '1 minute', a query runs indefinitely; otherwise it processes available data and stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.scratch import spooled
from clickloom.session import is_local, shuffle_partitions, temporary_settings
from clickloom.sources.live_table import LiveTable
from clickloom.sources.warehouse import Table

# Default state store on a cluster, where a stream without a watermark accumulates more state than fits on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    df: DataFrame,
    table: Table | LiveTable,
    write_batch: Callable[[DataFrame], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch` on each micro-batch, checkpointing alongside `table`. A restart may replay a batch."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize the batch once and read it outside the stream's session, where adaptive execution is disabled.
        with spooled(batch_df, table.spark) as materialized_df:
            write_batch(materialized_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with temporary_settings(df.sparkSession, _state_settings(df.sparkSession)):
        return (
            df.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation", f"{table.warehouse.folder}/_streams/{table.name}"
            )
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )


def _state_settings(spark: SparkSession) -> dict[str, str]:
    if is_local(spark):
        # Each state partition commits its own files per batch, so having more partitions than cores only adds overhead.
        num_partitions = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        return {"spark.sql.shuffle.partitions": str(num_partitions)}
    return {
        key: spark.conf.get(key, None) or value
        for key, value in ROCKSDB_STATE_CONF.items()
    }


def start_append_stream(
    table: Table, df: DataFrame, keys: Sequence[str], interval: str | None
) -> StreamingQuery:
    """Append one row for each key that is not already in the table."""
    table.create_if_absent(df.schema)
    return start_stream(
        df, table, lambda batch_df: table.insert_missing(batch_df, keys), interval
    )


def start_upsert_stream(
    table: LiveTable,
    aggregated_df: DataFrame,
    interval: str | None,
    only: Column | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into the table. If `only` is given, retain just the rows that currently match it."""
    table.create_if_absent(aggregated_df.schema)
    return start_stream(
        aggregated_df,
        table,
        lambda batch_df: table.upsert(batch_df, only),
        interval,
        "update",
    )


def with_optional_watermark(
    df: DataFrame, timestamp_col: str, max_lateness: str | None
) -> DataFrame:
    """Set a watermark on `timestamp_col` if `max_lateness` is given, e.g. '10 days'."""
    return df.withWatermark(timestamp_col, max_lateness) if max_lateness else df
