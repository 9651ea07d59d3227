"""Replay the scheduled runs of an incremental job to show how a schedule handles late-arriving events."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.functions.times import as_utc
from clickloom.sources.warehouse import Table, Warehouse

# Default schedule for the named queries: an initial load and a refresh four days later.
RUN_TIMES = (
    datetime(2024, 3, 27, 22, tzinfo=UTC),
    datetime(2024, 3, 31, 22, tzinfo=UTC),
)


def replay_job(
    job: Callable[[DataFrame, Warehouse, datetime], Table],
    events: DataFrame,
    target: Warehouse,
    run_times: Sequence[datetime],
) -> DataFrame:
    """Run `job` once per run time and return the final contents of its table.

    Earlier runs read only the rows loaded by their run time; the last run reads the full export.
    """
    for run_time in run_times:
        loaded_events = (
            events
            if run_time == run_times[-1]
            else events.where(col("loaded_at") <= as_utc(run_time))
        )
        table = job(loaded_events, target, run_time)
    return table.read()
