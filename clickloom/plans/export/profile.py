"""Profile the export's event parameters and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    least,
    posexplode,
    reverse,
)

from clickloom.events import has_event_name
from clickloom.functions.aggregates import sum_or_zero
from clickloom.functions.times import event_date, utc_date
from clickloom.operators.joins import skew_join
from clickloom.scratch import materialize
from clickloom.sources.inputs import is_intraday, read_events

VALUE_SLOTS = ("string", "int", "double")


def param_slot_catalog(events: DataFrame) -> DataFrame:
    """Profile value slot usage per event name and parameter. Reading only one slot misses values in the others."""
    entries = (
        events.select(
            "event_name",
            event_date().alias("day"),
            "event_params",
            col("event_params.key").alias("keys"),
        )
        .withColumn("keys_backwards", reverse("keys"))
        .select(
            "event_name",
            "day",
            "keys",
            "keys_backwards",
            posexplode("event_params").alias("position", "entry"),
        )
        .where("entry.key IS NOT NULL")
    )
    # Events have no unique ID, so count each event at the first occurrence of the key in its parameters.
    is_first = expr("array_position(keys, entry.key) = position + 1")
    is_last = expr(
        "array_position(keys_backwards, entry.key) = array_size(keys) - position"
    )
    slot_columns = {slot: col(f"entry.value.{slot}_value") for slot in VALUE_SLOTS}
    catalog = materialize(
        entries.groupBy("event_name", col("entry.key").alias("param_key")).agg(
            count("*").alias("entry_count"),
            count_if(is_first).alias("event_count"),
            count_if(is_first & ~is_last).alias("repeated_key_events"),
            *[
                count(value).alias(f"{slot}_entries")
                for slot, value in slot_columns.items()
            ],
            count_if(least(*[value.isNull() for value in slot_columns.values()])).alias(
                "empty_entries"
            ),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    return skew_join(
        catalog, events.groupBy("event_name").count(), ["event_name"]
    ).select(
        *catalog.columns[:-2],
        (col("event_count") / col("count")).alias("coverage"),
        "first_date",
        "last_date",
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Aggregate daily-shard events by event date and arrival delay in days, with cumulative completeness."""
    days_late = datediff(utc_date("loaded_at"), event_date())
    delays = (
        events.where(~is_intraday())
        .groupBy(event_date().alias("event_date"), days_late.alias("days_late"))
        .agg(
            count("*").alias("event_count"),
            count_if(has_event_name("purchase")).alias("purchase_count"),
            sum_or_zero("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
        )
    )
    date_window = Window.partitionBy("event_date")
    event_total = F.sum("event_count")
    return delays.withColumn(
        "complete_share",
        event_total.over(date_window.orderBy("days_late"))
        / event_total.over(date_window),
    )


def query_param_slot_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parameters and value slots used by each event name."""
    return param_slot_catalog(read_events(spark, sf_dir))


def query_late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of event arrival delays in days."""
    return late_arrival_profile(read_events(spark, sf_dir))
