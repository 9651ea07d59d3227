"""Build and incrementally update the stored sessions table."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from clickloom.events import SESSION_EVENTS, SESSION_KEYS, select_session_events
from clickloom.functions.times import as_utc, shard_name
from clickloom.operators.joins import join_null_safe
from clickloom.plans.replay import RUN_TIMES, replay_job
from clickloom.plans.sessions.rollup import user_sessions
from clickloom.scratch import materialize, spooled
from clickloom.sources.inputs import (
    in_shard_range,
    read_events,
    shard_names,
    shard_versions,
)
from clickloom.sources.warehouse import Table, Warehouse

# Current schema version. Changing it makes the next refresh or upsert rebuild the table.
VERSION_MARKER = "Version 5.8"

# Columns used to inspect the effect of a refresh on a session.
SESSION_SUMMARY_COLUMNS = [
    *SESSION_KEYS,
    "session_date",
    "session_start_timestamp",
    "session_end_timestamp",
    "session_page_view_count",
    "session_purchase_revenue",
]
_WEEK_SECONDS = 7 * 24 * 3600
# Ten years of weekly partitions. The modulo bounds the partition count even if the ids are not timestamps.
_INDEX_PARTITIONS = 520


def sessions_table(target: Warehouse) -> Table:
    """Return the sessions table, partitioned by session start date in US/Pacific."""
    return target.table("user_sessions", partition_by="session_date_pt")


def build_sessions(source: DataFrame, target: Warehouse, run_time: datetime) -> Table:
    """Create or replace the table from all of `source`."""
    return _rebuild_table(sessions_table(target), source, as_utc(run_time))


def refresh_sessions(
    source: DataFrame,
    target: Warehouse,
    run_time: datetime,
    lookback_days: int = 2,
    first_load_days: int | None = None,
) -> Table:
    """Overwrite the table's most recent days and add newer ones, reading only the shards for those days.

    Events arrive up to three days late, so everything from `lookback_days` before the latest stored date is
    recomputed. This is cheap but approximate: a session that spans the cutoff gets a second row, and events
    that arrive beyond the lookback window are missed. Use `upsert_sessions` for exact results.

    A table that is missing, empty or on another schema version is rebuilt from all shards, or from the daily shards
    of the last `first_load_days` days. An interrupted run is safe to retry, and a completed one is not repeated.
    """
    run_time = as_utc(run_time)
    table = sessions_table(target).recover()
    if (
        _is_current_version(table)
        and table.properties.get("run_time") == run_time.isoformat()
    ):
        expire_partitions(table, run_time.date())
        return table

    def read_shards_since(start_date: date) -> DataFrame:
        return source.where(
            in_shard_range(shard_name(start_date), shard_name(run_time.date()))
        )

    latest_dates = (
        _latest_date_by_partition(table) if _is_current_version(table) else {}
    )
    if any(latest_dates.values()):
        cutoff = date.fromisoformat(max(latest_dates.values())) - timedelta(
            lookback_days
        )
        with spooled(user_sessions(read_shards_since(cutoff), run_time)) as updates:
            affected_partitions = {
                day
                for day, latest in latest_dates.items()
                if latest >= cutoff.isoformat()
            } | table.partitions_of(updates)
            unchanged_dates = [
                entry
                for entry in latest_dates.items()
                if entry[0] not in affected_partitions
            ]
            properties = {
                "run_time": run_time.isoformat(),
                "exact_through": None,
                "latest_dates": unchanged_dates,
            }
            table.replace_where(
                col("session_date") >= cutoff,
                updates,
                affected_partitions,
                **properties,
            )
    elif first_load_days is None:
        _rebuild_table(table, source, run_time)
    else:
        _rebuild_table(
            table,
            read_shards_since(run_time.date() - timedelta(first_load_days)),
            run_time,
        )
    expire_partitions(table, run_time.date())
    return table


def _latest_date_by_partition(table: Table) -> dict[str | None, str]:
    """Return each partition's max `session_date` or '', using cached values for those unchanged by the last refresh."""
    partitions = table.partitions()
    cached_dates = {
        day: latest
        for day, latest in table.properties.get("latest_dates") or []
        if day in partitions
    }
    uncached_groups = table.read(partitions - cached_dates.keys()).groupBy(
        col(table.partition_by).cast("string")
    )
    return cached_dates | dict(
        uncached_groups.agg(
            coalesce(F.max("session_date").cast("string"), lit(""))
        ).collect()
    )


def upsert_sessions(source: DataFrame, target: Warehouse, run_time: datetime) -> Table:
    """Recompute and upsert sessions with new events since the last run, so the table matches a full rebuild.

    Only shards whose files changed are scanned for new rows. The session index locates the shards that hold the
    affected sessions' other events, regardless of age, and only those sessions are aggregated. Runs are idempotent.
    """
    run_time = as_utc(run_time)
    table = sessions_table(target).recover()
    index = session_index_table(target).recover()
    watermark = (
        table.properties.get("exact_through")
        if _is_current_version(table) and index.exists
        else None
    )
    previous_versions = table.properties.get("shard_versions", {}) if watermark else {}
    current_versions = shard_versions(source, previous_versions)
    properties = {
        "exact_through": run_time.isoformat(),
        "shard_versions": current_versions,
    }

    if watermark is None:
        index.overwrite(build_session_index(source))
        _rebuild_table(table, source, run_time, **properties)
    elif run_time > datetime.fromisoformat(watermark):
        is_unchanged = col("table_suffix").isin(
            [shard for shard, _ in current_versions.items() & previous_versions.items()]
        )
        is_new = ~is_unchanged & (col("loaded_at") > datetime.fromisoformat(watermark))
        with spooled(build_session_index(source.where(is_new))) as new_entries:
            affected_keys = materialize(new_entries.select(*SESSION_KEYS).distinct())
            existing_entries = materialize(
                index.read(index.partitions_of(new_entries)).join(
                    affected_keys, SESSION_KEYS, "left_semi"
                )
            )
            shards = shard_names(existing_entries.unionByName(new_entries))
            index.append(
                new_entries.join(existing_entries, new_entries.columns, "left_anti")
            )
        with spooled(
            user_sessions(
                source.where(col("table_suffix").isin(shards)), run_time, affected_keys
            )
        ) as updates:
            table.upsert(
                updates,
                SESSION_KEYS,
                run_time=run_time.isoformat(),
                latest_dates=None,
                **properties,
            )
    expire_partitions(table, run_time.date())
    return table


def session_index_table(target: Warehouse) -> Table:
    """Return the table where `upsert_sessions` stores the output of `build_session_index`."""
    return target.table("user_session_index", partition_by="id_week")


def build_session_index(events: DataFrame) -> DataFrame:
    """Map session keys to the shards that hold their events.

    Session ids are start timestamps, so a day's sessions cluster in the same `id_week` partition.
    """
    session_events = select_session_events(
        events, SESSION_EVENTS, table_suffix=col("table_suffix")
    )
    week = expr(f"pmod(ga_session_id DIV {_WEEK_SECONDS}, {_INDEX_PARTITIONS})")
    return (
        session_events.select(*SESSION_KEYS, "table_suffix")
        .distinct()
        .withColumn("id_week", week)
    )


def set_retention(table: Table, days: int | None) -> None:
    """Set the retention period, in days, for the table's date partitions; None disables expiration."""
    if days is not None and days < 1:
        raise ValueError("the retention must be at least one day")
    table.set_properties(retention_days=days)


def expire_partitions(table: Table, today: date) -> list[date]:
    """Drop date partitions outside the table's retention period as of `today`, and return their dates."""
    retention_days = table.properties.get("retention_days")
    if retention_days is None:
        return []
    partition_dates = sorted(
        date.fromisoformat(value) for value in table.recover().partitions() if value
    )
    expired = [day for day in partition_dates if (today - day).days >= retention_days]
    table.drop_partitions(day.isoformat() for day in expired)
    return expired


def _is_current_version(table: Table) -> bool:
    return VERSION_MARKER in table.properties.get("description", "")


def _rebuild_table(
    table: Table, events: DataFrame, run_time: datetime, **properties: object
) -> Table:
    sessions = user_sessions(events, run_time)
    table.overwrite(
        sessions,
        ["retention_days"],
        description=VERSION_MARKER,
        run_time=run_time.isoformat(),
        **properties,
    )
    return table


def query_user_sessions(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the sessions table and return it."""
    target = target or Warehouse.scratch(spark)
    return build_sessions(read_events(spark, sf_dir), target, datetime.now(UTC)).read()


def query_user_sessions_refresh(
    spark: SparkSession,
    sf_dir: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    target: Warehouse | None = None,
) -> DataFrame:
    """Return the sessions table after an initial load and an incremental refresh."""
    target = target or Warehouse.scratch(spark)
    return replay_job(
        refresh_sessions, read_events(spark, sf_dir), target, run_times
    ).select(*SESSION_SUMMARY_COLUMNS, "last_updated")


def query_user_sessions_upsert(
    spark: SparkSession,
    sf_dir: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    target: Warehouse | None = None,
) -> DataFrame:
    """Return the sessions table after an initial load and an exact upsert."""
    target = target or Warehouse.scratch(spark)
    return replay_job(
        upsert_sessions, read_events(spark, sf_dir), target, run_times
    ).select(*SESSION_SUMMARY_COLUMNS, "last_updated")


def query_session_partition_expiry(
    spark: SparkSession,
    sf_dir: str,
    retention_days: int = 30,
    run_time: datetime = RUN_TIMES[-1],
    target: Warehouse | None = None,
) -> DataFrame:
    """Count the sessions in each partition before and after applying a retention period."""
    target = target or Warehouse.scratch(spark)
    table = build_sessions(read_events(spark, sf_dir), target, run_time)
    counts_before = materialize(
        table.read().groupBy("session_date_pt").agg(count("*").alias("sessions_before"))
    )
    set_retention(table, retention_days)
    expired = expire_partitions(table, run_time.date())
    counts_after = table.read().groupBy("session_date_pt").count()
    return join_null_safe(
        counts_before, counts_after, ["session_date_pt"], "left"
    ).select(
        *counts_before.columns,
        col("session_date_pt").isin(expired).eqNullSafe(True).alias("expired"),
        coalesce("count", lit(0)).alias("sessions_after"),
    )
