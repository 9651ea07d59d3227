"""Skew-aware window computations per key (lag, lead, running totals, as-of lookups).

A window sorts each key in one task, which becomes a straggler when a kiosk or bot accounts for a third of the table.
Here non-skewed keys use a plain window, while hot keys are split into time slices of equal row counts. Each slice is
aggregated to one row, a window over these partial aggregates computes the carry-over from neighbouring slices, and
the slices are then processed in parallel.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from clickloom.operators.joins import HotKeys
from clickloom.scratch import materialize

SLICE_COLUMN = "time_slice"
SLICE_COUNT = 2_048


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over a key's rows strictly before the current row, or strictly after it if `ahead`."""

    value: Column
    fold: Callable[[Column], Column]
    """Aggregate function applied to a window frame whose last row is nearest to the current row."""
    merge: Callable[[Column, Column], Column]
    """Merges the partial aggregates of nearer and farther rows; either may be null."""
    ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = desc if self.ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def summary(self, order_by: Sequence[str]) -> Column:
        """Aggregate a whole slice without assuming that its rows are sorted."""
        if self.fold is not _last_non_null:
            return self.fold(self.value)
        agg_func = min_by if self.ahead else max_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order_by)))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _null_safe_add(near: Column, far: Column) -> Column:
    return coalesce(near, lit(0)) + coalesce(far, lit(0))


def previous(value: Column) -> RunningAggregate:
    """Return the last non-null value in the preceding rows."""
    return RunningAggregate(value, _last_non_null, coalesce)


def following(value: Column) -> RunningAggregate:
    """Return the first non-null value in the following rows."""
    return RunningAggregate(value, _last_non_null, coalesce, ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def count_before(condition: Column) -> RunningAggregate:
    """Count the preceding rows that satisfy the condition."""
    return sum_before(condition.cast("long"))


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum value in the preceding rows."""
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, with hot keys split into time slices."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Timeline":
        """Build a timeline partitioned by `keys`, which must not be null.

        `order_by` must start with a non-null numeric time column and be unique within each key.
        """
        rows = materialize(rows)
        hot = HotKeys.find(rows, keys)
        non_skewed = rows.where(~hot.contain(keys)).withColumn(SLICE_COLUMN, lit(0))
        return cls(
            keys,
            order_by,
            non_skewed,
            (
                _with_time_slice(rows.where(hot.contain(keys)), order_by[0])
                if hot
                else None
            ),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, with a `SLICE_COLUMN` that is non-decreasing in each key's sort order."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced)
        )

    def add(self, **columns: RunningAggregate) -> "Timeline":
        """Add or replace running aggregate columns. Their expressions cannot reference columns set in the same call."""
        window_columns = {
            name: agg.merge(agg.over(agg.value, self.keys, self.order), lit(None))
            for name, agg in columns.items()
        }
        sliced = None if self.sliced is None else self._add_by_slice(columns)
        return replace(
            self, ordinary=self.ordinary.withColumns(window_columns), sliced=sliced
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply `func`, which must process each key independently and preserve the key, order and slice columns."""
        sliced = None if self.sliced is None else func(self.sliced)
        return replace(self, ordinary=func(self.ordinary), sliced=sliced)

    def where(self, condition: Column) -> "Timeline":
        """Filter to the rows that satisfy the condition."""
        return self.transform(lambda rows: rows.where(condition))

    def _add_by_slice(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        rows = materialize(self.sliced.drop(*columns))
        slice_keys = [*self.keys, SLICE_COLUMN]
        partial_aggs = rows.groupBy(*slice_keys).agg(
            *[agg.summary(self.order).alias(name) for name, agg in columns.items()]
        )
        carry_over = partial_aggs.withColumns(
            {
                name: agg.over(col(name), self.keys, [SLICE_COLUMN])
                for name, agg in columns.items()
            }
        )
        # Without the hint, Spark may broadcast the rows to the partial aggregates, which are in one task per key.
        return rows.join(carry_over.hint("shuffle_hash"), slice_keys).withColumns(
            {
                name: agg.merge(agg.over(agg.value, slice_keys, self.order), col(name))
                for name, agg in columns.items()
            }
        )


def _with_time_slice(rows: DataFrame, time_column: str) -> DataFrame:
    discretizer = QuantileDiscretizer(
        inputCol=time_column,
        outputCol=SLICE_COLUMN,
        numBuckets=SLICE_COUNT,
        relativeError=0.5 / SLICE_COUNT,
    )
    return (
        discretizer.fit(rows)
        .transform(rows)
        .withColumn(SLICE_COLUMN, col(SLICE_COLUMN).cast("int"))
    )


def collapse_state_runs(
    observations: DataFrame, keys: Sequence[str], state: str, *aggs: Column
) -> DataFrame:
    """Collapse consecutive observations with the same state into one row per run (gaps and islands).

    The input must have one non-null observation per key and time `at`. Each output row has the keys, `run_no`
    (1-based), the state, `first_at`, `last_at`, `next_at` (the start of the next run, or null for the last run)
    and `aggs` computed over the run's observations.
    """
    state_changed = ~col(state).eqNullSafe(col("previous_state"))
    numbered = (
        Timeline.of(observations, keys, ["at"])
        .add(previous_state=previous(col(state)), next_at=following(col("at")))
        .add(earlier_changes=count_before(state_changed))
        .rows.withColumn("run_no", col("earlier_changes") + state_changed.cast("long"))
    )
    return numbered.groupBy(*keys, "run_no", state).agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        max_by("next_at", "at").alias("next_at"),
        *aggs,
    )
