"""Write copies of the export partitioned by shard. Each copy can be read with `read_export`."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    regexp_replace,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from clickloom.functions.times import event_date, from_micros, shard_name
from clickloom.operators.joins import HotKeys, union_all
from clickloom.plans.replay import RUN_TIMES
from clickloom.sources.inputs import (
    INTRADAY_PREFIX,
    in_shard_range,
    is_intraday,
    read_events,
    read_export,
    read_shard_range,
    shard_names,
)
from clickloom.sources.warehouse import MAX_OPEN_FILES, Table, Warehouse

# Rows matching on these columns are duplicates. The timestamp comes first because it resolves most comparisons.
EVENT_DEDUP_KEY = [
    "event_timestamp",
    "event_name",
    "event_date",
    "user_pseudo_id",
    "event_params",
]
_EVENT_TIME_COLUMNS = ["event_date", "event_timestamp"]


def shard_table(target: Warehouse, name: str, rebalance: bool = False) -> Table:
    """Return a table partitioned by shard. A plain copy needs no shuffle if read via `split_by_shard_ranges`."""
    return target.table(name, partition_by="table_suffix", rebalance=rebalance)


def split_by_shard_ranges(events: DataFrame) -> DataFrame:
    """Split the scan of `events` by shard range, if needed, so each task can write all its shards concurrently.

    A task with too many shards would sort and spill its rows. One scan of the shard column checks for such tasks.
    Only if there are any are the events scanned once per shard range, which is six scans for a year of shards.
    """
    shards_per_task = events.groupBy(spark_partition_id()).agg(
        count_distinct(struct("table_suffix")).alias("shards")
    )
    if shards_per_task.where(col("shards") >= MAX_OPEN_FILES).isEmpty():
        return events
    names = sorted(set(shard_names(events)) - {None})
    range_size = MAX_OPEN_FILES - 1
    shard_ranges = [
        names[start : start + range_size] for start in range(0, len(names), range_size)
    ]
    scans = [
        events.where(in_shard_range(shards[0], shards[-1])) for shards in shard_ranges
    ]
    return union_all([*scans, events.where(isnull("table_suffix"))])


def write_shards(
    events: DataFrame,
    target: Warehouse,
    name: str = "events",
    rebalance: bool | None = None,
) -> Table:
    """Create or replace a sharded copy of `events`, applying `split_by_shard_ranges` by default.

    To avoid recomputing an expensive input, set `rebalance`: True if a shuffle has mixed its shards, else False.
    """
    table = shard_table(target, name, bool(rebalance))
    table.overwrite(split_by_shard_ranges(events) if rebalance is None else events)
    return table


def shard_summary(events: DataFrame) -> DataFrame:
    """Return the event count, parameter count and time range of each shard."""
    return events.groupBy("table_suffix").agg(
        count("*").alias("event_count"),
        zeroifnull(F.sum(array_size("event_params.key"))).alias("param_count"),
        from_micros(F.min("event_timestamp")).alias("first_event_at"),
        from_micros(F.max("event_timestamp")).alias("last_event_at"),
    )


def _with_shard_selection(events: DataFrame) -> DataFrame:
    """Add `shard_day`, the shard type selected for that day (`kept_from`), and a row-level `is_kept` flag."""
    shard_day = regexp_replace("table_suffix", f"^{INTRADAY_PREFIX}", "")
    has_daily = shard_day.isin(shard_names(events.where(~is_intraday())))
    return events.withColumns(
        {
            "shard_day": shard_day,
            "kept_from": when(has_daily, "daily").otherwise("intraday"),
            "is_kept": ~(is_intraday() & has_daily),
        }
    )


def reconcile_intraday(
    events: DataFrame, target: Warehouse, name: str = "events_reconciled"
) -> DataFrame:
    """Write one shard per day, preferring daily over intraday, and return kept and dropped event counts.

    Output shards are named by date so that range scans include today. `kept_from` records the source shard type.
    """
    flagged_events = _with_shard_selection(events)
    reconciled_events = flagged_events.where("is_kept").withColumn(
        "table_suffix", col("shard_day")
    )
    write_shards(reconciled_events.select(*events.columns, "kept_from"), target, name)
    return flagged_events.groupBy("shard_day", "event_name", "kept_from").agg(
        count_if("is_kept").alias("kept_events"),
        count_if(~col("is_kept")).alias("dropped_events"),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per event, with its input row counts in `copies` and `intraday_copies`.

    Rows from daily shards take precedence, with ties broken by earliest load time.

    A single range repartition on event time both co-locates duplicates and limits the shards each task writes.
    A hot timestamp cannot be split by range, so its rows are aggregated map-side and hash partitioned instead.
    """
    hot_keys = HotKeys.find(events, _EVENT_TIME_COLUMNS)
    parts = [
        _merge_duplicates(
            events.where(~hot_keys.contain(_EVENT_TIME_COLUMNS)).repartitionByRange(
                *_EVENT_TIME_COLUMNS
            )
        )
    ]
    if hot_keys:
        parts.append(
            _merge_duplicates(events.where(hot_keys.contain(_EVENT_TIME_COLUMNS))).hint(
                "rebalance", "table_suffix"
            )
        )
    return union_all(parts)


def _merge_duplicates(events: DataFrame) -> DataFrame:
    non_key_columns = [
        "loaded_at",
        *[
            name
            for name in events.columns
            if name not in (*EVENT_DEDUP_KEY, "loaded_at")
        ],
    ]
    merged = events.groupBy(*EVENT_DEDUP_KEY).agg(
        F.min(struct(is_intraday().alias("is_intraday"), *non_key_columns)).alias(
            "kept"
        ),
        count("*").alias("copies"),
        count_if(is_intraday()).alias("intraday_copies"),
    )
    columns = [
        f"kept.{name}" if name in non_key_columns else name for name in events.columns
    ]
    return merged.select(*columns, "copies", "intraday_copies")


def deduplicate_export(
    events: DataFrame, target: Warehouse, name: str = "events_distinct"
) -> DataFrame:
    """Write the output of `deduplicate_events` by shard and return duplicate counts by date and event name."""
    deduplicated = write_shards(
        deduplicate_events(events), target, name, rebalance=False
    ).read()
    return deduplicated.groupBy(event_date().alias("event_date"), "event_name").agg(
        F.sum("copies").alias("input_rows"),
        count("*").alias("kept_rows"),
        F.sum(col("copies") - 1).alias("removed_rows"),
        F.sum(col("intraday_copies") - is_intraday().cast("long")).alias(
            "removed_intraday"
        ),
        F.max("copies").alias("max_copies"),
    )


def query_shard_range_scan(
    spark: SparkSession,
    sf_dir: str,
    today: date = RUN_TIMES[-1].date(),
    days: int = 7,
    target: Warehouse | None = None,
) -> DataFrame:
    """Shard the export, then summarise a full scan and scans of the last `days` days with and without today."""
    target = target or Warehouse.scratch(spark)
    folder = write_shards(read_events(spark, sf_dir), target).folder
    first_shard = shard_name(today - timedelta(days - 1))
    scans = {
        "all": read_export(spark, folder),
        "through_today": read_shard_range(
            spark, folder, first_shard, shard_name(today)
        ),
        "through_yesterday": read_shard_range(
            spark, folder, first_shard, shard_name(today - timedelta(1))
        ),
    }
    return union_all(
        [
            shard_summary(scan).select(lit(name).alias("scan_name"), "*")
            for name, scan in scans.items()
        ]
    )


def query_intraday_shard_reconcile(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Reconcile daily and intraday shards so that no day is double-counted."""
    target = target or Warehouse.scratch(spark)
    return reconcile_intraday(read_events(spark, sf_dir), target)


def query_deduplicate_export(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write a deduplicated copy of the export and return duplicate counts."""
    target = target or Warehouse.scratch(spark)
    return deduplicate_export(read_events(spark, sf_dir), target)
