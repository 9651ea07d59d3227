"""Approximate vitals percentiles for any date range, from one stored KLL sketch per metric and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
)

from clickloom.functions.times import week_start
from clickloom.plans.vitals.readings import metric_readings
from clickloom.sources.inputs import read_events
from clickloom.sources.warehouse import Table, Warehouse

# A sketch of this size stays under 50 kB, with a rank error within 0.15 percentile points at 99% confidence.
SKETCH_SIZE = 2_048
PERCENTILES = (50, 75, 95)


def store_daily_sketches(events: DataFrame, target: Warehouse) -> Table:
    """Build daily sketches from `events` and overwrite only the matching date partitions."""
    table = target.table("vitals_daily_sketches", partition_by="event_date")
    daily_groups = metric_readings(events).groupBy("metric_name", "event_date")
    table.overwrite_partitions(
        daily_groups.agg(kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
    )
    return table


def percentiles_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each metric's exact reading count and approximate percentiles for an inclusive date range."""
    return _merge_sketches(
        sketches.where(col("event_date").between(start_date, end_date)), ["metric_name"]
    )


def weekly_percentiles(sketches: DataFrame) -> DataFrame:
    """Return each metric's reading count and approximate percentiles by week; a null `week_start` covers all dates."""
    periods = array_distinct(array(week_start("event_date"), lit(None)))
    return _merge_sketches(
        sketches.withColumn("week_start", explode(periods)),
        ["metric_name", "week_start"],
    )


def _merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    merged = sketches.groupBy(*keys).agg(
        kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    return merged.select(
        *keys,
        kll_sketch_get_n_double("sketch").alias("readings"),
        *[
            kll_sketch_get_quantile_double("sketch", lit(p / 100)).alias(f"p{p}")
            for p in PERCENTILES
        ],
    )


def query_approx_vitals_percentiles(
    spark: SparkSession, sf_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Store the daily sketches, then merge them to estimate weekly and overall percentiles."""
    target = target or Warehouse.scratch(spark)
    return weekly_percentiles(
        store_daily_sketches(read_events(spark, sf_dir), target).read()
    )
