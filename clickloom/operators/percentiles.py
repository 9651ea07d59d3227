"""Exact percentiles of groups that are too large for one task.

Spark's exact percentile collects a group's distinct values in one buffer. This module builds a histogram of narrow
logarithmic bins, finds the bin containing each target rank, and sorts only that bin's distinct values, in slices if
there are many. Percentile p is the smallest value with at least p% of the values at or below it.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    signum,
    struct,
    when,
)

from clickloom.operators.joins import join_null_safe
from clickloom.operators.timeline import Timeline, sum_before

BINS_PER_DOUBLING = 64
# Each bin's values are hashed into this many sub-buckets, one per bit of an occupancy mask.
PARTS_PER_BIN = 64
_DOUBLINGS_BELOW_ONE = 1_075


def value_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count occurrences of each `value` per key, as input to the percentile functions. Values must be finite."""
    return rows.groupBy(*keys, "value").agg(F.count("*").alias("weight"))


def percentiles(
    counts: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return one row per key, including null, with `size`, `mean` and a column such as `p75` for each percentile."""
    binned = _assign_bins(counts)
    targets = _target_bins(_histogram(binned, keys), keys, percents)
    return _select_percentiles(_values_in_bins(binned, targets, keys), keys, percents)


def overlapping_percentiles(
    counts: DataFrame,
    series_keys: Sequence[str],
    cell_groups: Column,
    percents: Sequence[int],
) -> DataFrame:
    """Compute `percentiles` for overlapping groups, such as sliding windows or the grouping sets of a cube.

    `counts` is keyed by `series_keys`, which every group retains, plus the columns that identify a cell.
    `cell_groups` is the array of groups that a cell belongs to. Bin counts are replicated to each of these groups,
    but a value is replicated only to those with a target rank in its bin.
    """
    keys = [*series_keys, "group"]
    cell_keys = counts.drop("value", "weight").columns
    binned = _assign_bins(counts)
    cell_bins = _histogram(binned, cell_keys).withColumn("group", explode(cell_groups))
    histogram = cell_bins.groupBy(*keys, "bin").agg(
        F.sum("in_bin").alias("in_bin"), F.sum("mass").alias("mass")
    )
    targets = _target_bins(histogram, keys, percents).hint("shuffle_hash")
    target_cells = join_null_safe(
        cell_bins.drop("in_bin", "mass"), targets, [*keys, "bin"]
    )
    grouped_values = _values_in_bins(binned, target_cells, cell_keys).groupBy(
        *targets.columns, "value"
    )
    return _select_percentiles(
        grouped_values.agg(F.sum("weight").alias("weight")), keys, percents
    )


def _assign_bins(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "bin": _bin_index(col("value")),
            "part": pmod(F.hash("value"), lit(PARTS_PER_BIN)),
        }
    )


def _values_in_bins(
    binned: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the values in the target bins, salting the join by sub-bucket so that no task gets a whole bin."""
    occupied = expr(
        f"filter(sequence(0, {PARTS_PER_BIN - 1}), part -> getbit(parts, part) = 1)"
    )
    # Use the few target rows per group as the hash join's build side, so the values stream through without a sort.
    salted_targets = (
        targets.withColumn("part", explode(occupied)).drop("parts").hint("shuffle_hash")
    )
    return join_null_safe(binned, salted_targets, [*keys, "bin", "part"]).drop("part")


def _bin_index(value: Column) -> Column:
    """Return a logarithmic bin index that is non-decreasing in `value`."""
    magnitude = floor((log2(F.abs(value)) + _DOUBLINGS_BELOW_ONE) * BINS_PER_DOUBLING)
    return when(value == 0, 0).otherwise(signum(value).cast("long") * magnitude)


def _histogram(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    return binned.groupBy(*keys, "bin").agg(
        F.sum("weight").alias("in_bin"),
        F.sum(col("weight") * col("value")).alias("mass"),
        expr("bit_or(shiftleft(1L, part)) AS parts"),
    )


def _target_bins(
    histogram: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the bins containing a target rank, with the number of values in lower bins as `below`."""
    running_window = Window.partitionBy(*keys).orderBy("bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "through": F.sum("in_bin").over(running_window),
            "size": F.sum("in_bin").over(full_window),
            "mass": F.sum("mass").over(full_window),
        }
    ).withColumn("below", col("through") - col("in_bin"))
    contains_rank = [
        _reaches_percentile(col("through"), p) & ~_reaches_percentile(col("below"), p)
        for p in percents
    ]
    mean = col("mass") / col("size")
    return (
        cumulative.where(reduce(or_, contains_rank))
        .withColumn("mean", mean)
        .drop("in_bin", "through", "mass")
    )


def _select_percentiles(
    candidates: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    # Timeline requires non-null keys, and a struct is non-null even when its fields are null.
    bins = Timeline.of(
        candidates.withColumn("place", struct(*keys, "bin")).drop(*keys),
        ["place"],
        ["value"],
    )
    running_count = col("below") + col("below_in_bin") + col("weight")
    return (
        bins.add(below_in_bin=sum_before(col("weight")))
        .rows.groupBy(*[f"place.{key}" for key in keys])
        .agg(
            F.max("size").alias("size"),
            F.max("mean").alias("mean"),
            *[
                F.min(when(_reaches_percentile(running_count, p), col("value"))).alias(
                    f"p{p}"
                )
                for p in percents
            ],
        )
    )


def _reaches_percentile(count: Column, percent: int) -> Column:
    return count * 100 >= col("size") * percent
