"""Helpers for event-level tables, which are partitioned by the UTC date of `event_timestamp`."""

from pyspark.sql import Column, DataFrame

from clickloom.functions.times import event_time, utc_date, utc_midnight

EVENT_DAY = "event_day"


def event_time_columns() -> list[Column]:
    """Return an export event's `event_timestamp`, and that timestamp truncated to UTC midnight as `event_date`."""
    return [
        event_time().alias("event_timestamp"),
        utc_midnight(event_time()).alias("event_date"),
    ]


def with_event_day(df: DataFrame, timestamp_col: str = "event_timestamp") -> DataFrame:
    """Add the partition column; a Parquet table cannot be partitioned by an expression."""
    return df.withColumn(EVENT_DAY, utc_date(timestamp_col))
