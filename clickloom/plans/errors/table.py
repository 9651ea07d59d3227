"""Load the flattened browser error table, by full refresh or by one of two incremental insert-only merges."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.events import has_event_name
from clickloom.functions.params import string_param, text_param
from clickloom.functions.times import as_utc, shard_name
from clickloom.operators.joins import skew_join
from clickloom.plans.event_tables import EVENT_DAY, event_time_columns, with_event_day
from clickloom.plans.replay import RUN_TIMES, replay_job
from clickloom.scratch import spooled
from clickloom.sources.inputs import in_shard_range, read_events
from clickloom.sources.warehouse import Table, Warehouse

# Device fields and event parameters projected into the error table, in column order.
DEVICE_FIELDS = (
    "web_info.browser",
    "web_info.browser_version",
    "category",
    "mobile_marketing_name",
    "mobile_brand_name",
    "mobile_model_name",
    "operating_system",
    "operating_system_version",
)
ERROR_PARAMS = (
    "error_message",
    "error_type",
    "error_filename",
    "error_lineno",
    "error_colno",
    "error_object_type",
)

# Merge key: rows that match on these columns are treated as the same error.
ERROR_KEY = ["event_timestamp", "error_message", "page_location"]


def website_errors(events: DataFrame, keep_numbers: bool = False) -> DataFrame:
    """Flatten each exception event into a row with page and device columns, without deduplicating.

    HTTP statuses and many line numbers arrive as integers. They become null unless `keep_numbers` is set.
    """
    get_param = text_param if keep_numbers else string_param
    return events.where(has_event_name("exception")).select(
        *event_time_columns(),
        *[
            col(f"device.{field}").alias(f"device_{field.removeprefix('web_info.')}")
            for field in DEVICE_FIELDS
        ],
        get_param("page_location").alias("page_location"),
        text_param("page_type").alias("page_type"),
        *[get_param(key).alias(key) for key in ERROR_PARAMS],
    )


def errors_table(target: Warehouse) -> Table:
    """Return the full-refresh error table."""
    return target.table("website_errors", partition_by=EVENT_DAY)


def build_website_errors(
    source: DataFrame, target: Warehouse, run_time: datetime
) -> Table:
    """Create or replace the error table from all of `source`."""
    table = errors_table(target)
    table.overwrite(
        with_event_day(website_errors(source)), run_time=as_utc(run_time).isoformat()
    )
    return table


def merge_errors(
    source: DataFrame, target: Warehouse, run_time: datetime, lookback_days: int = 2
) -> Table:
    """Insert exceptions from recent shards that do not match an existing row. Existing rows are never updated.

    The watermark is `lookback_days` before the latest partition date. Only rows dated after it can match, and null
    keys never match, so overlapping runs insert some duplicates; `merge_errors_once` avoids this. A retry with
    the same `run_time` inserts only the rows that earlier attempts did not write.
    """
    table = target.table("website_errors_incremental", partition_by=EVENT_DAY).recover()
    is_restart = table.properties.get("merging")
    if not table.partitions():
        # The initial load is committed atomically.
        table.overwrite(
            _with_load_metadata(website_errors(source), run_time),
            run_time=as_utc(run_time).isoformat(),
        )
    elif table.properties.get("run_time") != as_utc(run_time).isoformat():
        with _read_incremental_shards(source, table, run_time, lookback_days) as (
            events,
            watermark,
        ):
            with spooled(
                _with_load_metadata(website_errors(events), run_time)
            ) as batch:
                existing = table.read(table.partitions_of(batch))
                is_current_run = col("last_updated") == as_utc(run_time)
                # Equal timestamps share a partition date, so the date filter can prune target partitions.
                existing_keys = (
                    existing.where(~is_current_run & (col(EVENT_DAY) > watermark))
                    .select(*ERROR_KEY)
                    .distinct()
                )
                unmatched = skew_join(
                    batch, existing_keys, ERROR_KEY, "left_anti"
                ).select(*existing.columns)
                table.append(
                    unmatched.exceptAll(existing.where(is_current_run))
                    if is_restart
                    else unmatched
                )
    return table


def merge_errors_once(
    source: DataFrame, target: Warehouse, run_time: datetime, lookback_days: int = 2
) -> Table:
    """Insert new errors from recent shards, deduplicating on `ERROR_KEY` and keeping numeric messages as strings."""
    table = target.table("website_errors_distinct", partition_by=EVENT_DAY)
    with _read_incremental_shards(source, table, run_time, lookback_days) as (
        events,
        _,
    ):
        with spooled(
            _with_load_metadata(website_errors(events, keep_numbers=True), run_time)
        ) as batch:
            table.insert_missing(batch, ERROR_KEY)
    return table


@contextmanager
def _read_incremental_shards(
    source: DataFrame, table: Table, run_time: datetime, lookback_days: int
) -> Iterator[tuple[DataFrame, date | None]]:
    """Yield (events, watermark) for shards from the watermark through the day before the run.

    All shards are read if the table is empty. An interrupted merge may have written its latest partition but not
    earlier ones, so the watermark is persisted in the table properties and reused until the merge completes.
    """
    if not table.properties.get("merging"):
        latest_partition = max(table.partitions() - {None}, default=None)
        watermark = (
            latest_partition
            and (
                date.fromisoformat(latest_partition) - timedelta(lookback_days)
            ).isoformat()
        )
        table.create_if_absent(
            _with_load_metadata(website_errors(source), run_time).schema
        )
        table.set_properties(merging=True, mark=watermark)
    if table.properties["mark"] is None:
        yield source, None
    else:
        watermark = date.fromisoformat(table.properties["mark"])
        yield source.where(
            in_shard_range(
                shard_name(watermark),
                shard_name(as_utc(run_time).date() - timedelta(1)),
            )
        ), watermark
    table.set_properties(merging=False, run_time=as_utc(run_time).isoformat())


def _with_load_metadata(errors: DataFrame, run_time: datetime) -> DataFrame:
    return with_event_day(
        errors.select(lit(as_utc(run_time)).alias("last_updated"), "*")
    )


def query_website_errors(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild the error table and return it."""
    target = target or Warehouse.scratch(spark)
    table = build_website_errors(read_events(spark, sf_dir), target, datetime.now(UTC))
    return table.read().drop(EVENT_DAY)


def query_website_errors_merge(
    spark: SparkSession,
    sf_dir: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    target: Warehouse | None = None,
) -> DataFrame:
    """Return the error table after an initial load and an insert-only merge."""
    target = target or Warehouse.scratch(spark)
    return replay_job(merge_errors, read_events(spark, sf_dir), target, run_times).drop(
        EVENT_DAY
    )


def query_website_errors_merge_once(
    spark: SparkSession,
    sf_dir: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    target: Warehouse | None = None,
) -> DataFrame:
    """Return the deduplicated error table after an initial load, a merge, and a rerun of that merge."""
    target = target or Warehouse.scratch(spark)
    merged_errors = replay_job(
        merge_errors_once,
        read_events(spark, sf_dir),
        target,
        (*run_times, run_times[-1]),
    )
    return merged_errors.select(
        *ERROR_KEY, "error_type", "error_filename", "error_lineno", "last_updated"
    )
