"""Estimate active visitors over any date range from stored daily HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from clickloom.functions.times import event_date
from clickloom.sources.inputs import read_events
from clickloom.sources.warehouse import Table, Warehouse

# 2^15 registers take 16 kB and give a standard error of 0.6%.
REGISTER_BITS = 15


def store_daily_visitor_sketches(events: DataFrame, target: Warehouse) -> Table:
    """Build a visitor sketch for each date in `events` and overwrite only those date partitions."""
    table = target.table("daily_visitor_sketches", partition_by="event_date")
    # Hash the ids first because the sketch ignores empty strings.
    sketches = (
        events.where("user_pseudo_id IS NOT NULL")
        .groupBy("event_date")
        .agg(hll_sketch_agg(xxhash64("user_pseudo_id"), REGISTER_BITS).alias("sketch"))
    )
    table.overwrite_partitions(sketches.withColumn("event_date", event_date()))
    return table


def active_visitors(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct visitors over trailing windows of calendar days, for each date that has visitors."""

    def estimate_visitors(days: int) -> Column:
        merged_sketch = hll_union_agg(
            when(col("age") < days, col("sketch")), allowDifferentLgConfigK=True
        )
        return hll_sketch_estimate(merged_sketch).alias(f"visitors_{days}d")

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(F.min("age").alias("age"), *map(estimate_visitors, window_days))
        .where("age = 0")
        .drop("age")
    )


def query_approx_active_visitors(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Store the daily sketches, and estimate daily, 7-day and 28-day visitors from them."""
    target = target or Warehouse.scratch(spark)
    return active_visitors(
        store_daily_visitor_sketches(read_events(spark, sf_dir), target).read()
    )
