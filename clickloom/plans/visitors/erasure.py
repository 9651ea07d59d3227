"""Apply right-to-be-forgotten requests to a stored export and its derived tables."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from clickloom.events import SESSION_KEYS
from clickloom.functions.params import int_param
from clickloom.functions.values import non_empty
from clickloom.operators.joins import (
    prepartition_for_joins,
    join_null_safe,
    bloom_filtered_join,
    estimate_hash_table_bytes,
)
from clickloom.plans.event_tables import with_event_day
from clickloom.plans.sessions.rollup import user_sessions
from clickloom.plans.sessions.table import (
    build_session_index,
    session_index_table,
    sessions_table,
)
from clickloom.plans.vitals.summary import vitals_table, web_vitals_summary
from clickloom.scratch import materialize, spooled
from clickloom.sources.warehouse import Table

_BYTES_PER_ID = 32
_READING_KEY = ["ga_session_id", "metric_id"]
_TIMESTAMP_FORMAT_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}


def erase_accounts(requests: DataFrame, export: Table, run_time: datetime) -> None:
    """Delete all events for the `user_id`s in `requests`, and all signed-out events from their browsers.

    Other accounts' events are retained, even on a shared browser. Requests with a null or empty `user_id` are
    ignored. The sessions, session index and vitals tables in the export's warehouse, if they exist, are reconciled
    with the remaining events. Only partitions with changed rows are rewritten, so a rerun is a no-op.

    The export is rewritten last because its events hold the browser-to-account mapping. A run that fails before
    that step can rebuild the mapping on restart.
    """
    events = export.recover().read()
    join_owners = _make_owner_join(requests, events)
    session_id = int_param("ga_session_id").alias("ga_session_id")
    affected_sessions = materialize(
        join_owners(events, "left_semi").select("table_suffix", session_id).distinct()
    )
    if not (partitions := export.partitions_of(affected_sessions)):
        return

    def exclude_erased_events(df: DataFrame) -> DataFrame:
        return join_owners(df, "left_anti").select(*df.columns)

    # Vitals readings take labels from all visitors sharing a session id, so recompute every row for each affected id.
    session_ids = materialize(
        affected_sessions.select("ga_session_id").dropna().distinct()
    )
    session_ids_bytes = session_ids.count() * _BYTES_PER_ID

    def filter_to_affected(df: DataFrame) -> DataFrame:
        return bloom_filtered_join(
            df, session_ids, session_ids_bytes, ["ga_session_id"], "left_semi"
        )

    target = export.warehouse
    with spooled(
        filter_to_affected(
            exclude_erased_events(events.select("*", session_id))
        ).select(*events.columns)
    ) as retained_events:
        derived_tables = [
            (
                sessions_table(target),
                user_sessions(retained_events, run_time),
                SESSION_KEYS,
            ),
            (
                session_index_table(target),
                build_session_index(retained_events),
                [*SESSION_KEYS, "table_suffix"],
            ),
            (
                vitals_table(target),
                with_event_day(web_vitals_summary(retained_events, run_time)),
                _READING_KEY,
            ),
        ]
        for table, expected, keys in derived_tables:
            if table.exists:
                _reconcile_rows(
                    table, filter_to_affected(table.recover().read()), expected, keys
                )
    export.rewrite(partitions, exclude_erased_events(export.read(partitions)))


def _make_owner_join(
    requests: DataFrame, events: DataFrame
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that semi- or anti-joins events against the requested accounts and their browsers.

    The `owner` join key is the event's account, or its browser if signed out, so a single join covers both cases.
    """
    account_key = concat(lit("a"), non_empty(col("user_id")))
    browser_key = concat(lit("b"), "user_pseudo_id")

    def make_join(owners: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
        size_bytes = estimate_hash_table_bytes(owners, "owner")
        owner_key = coalesce(account_key, browser_key)
        owners = prepartition_for_joins(owners, size_bytes, ["owner"])
        return lambda df, how: bloom_filtered_join(
            df.withColumn("owner", owner_key), owners, size_bytes, ["owner"], how
        )

    accounts = materialize(
        requests.select(account_key.alias("owner")).dropna().distinct()
    )
    account_events = make_join(accounts)(events, "left_semi")
    browsers = materialize(
        account_events.select(browser_key.alias("owner")).dropna().distinct()
    )
    return make_join(accounts.unionByName(browsers))


def _reconcile_rows(
    table: Table, existing: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> None:
    """Sync the table's `existing` rows to `expected`, skipping keys whose rows differ only in `last_updated`."""
    row_hash = unhex(
        sha2(
            to_json(
                struct(*expected.drop("last_updated").columns),
                _TIMESTAMP_FORMAT_OPTIONS,
            ),
            256,
        )
    )
    # Existing rows are only compared and deleted, so just their key, partition and hash are needed.
    existing_hashes = existing.select(
        *keys, table.partition_by, row_hash.alias("content"), lit(1).alias("surplus")
    )
    combined = expected.withColumns(
        {"content": row_hash, "surplus": lit(-1)}
    ).unionByName(existing_hashes, allowMissingColumns=True)
    with spooled(combined) as staged:
        count_diffs = staged.groupBy(*keys, "content").agg(
            F.sum("surplus").alias("surplus")
        )
        changed_keys = count_diffs.where("surplus != 0").select(*keys)
        with spooled(
            join_null_safe(staged.drop("content"), changed_keys, keys, "left_semi")
        ) as changed_rows:
            updates = changed_rows.where("surplus < 0").select(*expected.columns)
            table.upsert(updates, keys, replacing=changed_rows, latest_dates=None)
