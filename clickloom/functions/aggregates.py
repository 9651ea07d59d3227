"""Aggregates that support partial aggregation before the shuffle and do not depend on row order."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct, when

from clickloom.functions.projection import project

# Either an (aggregate function, input expression) pair or a complete aggregate expression over projected columns.
AggregateSpec = tuple[Callable[[str], Column], Column] | Column


def aggregate_by_keys(
    rows: DataFrame,
    keys: Mapping[str, Column],
    inputs: Mapping[str, Column],
    choose: Callable[[DataFrame], DataFrame] | None = None,
    **agg_specs: AggregateSpec,
) -> DataFrame:
    """Group `rows` by `keys` and compute `agg_specs`, which may reference `inputs` and each other's input columns.

    All inputs are projected before grouping. Spark uses sort-based aggregation for strings and would otherwise
    sort the entire nested row. `choose` may filter or repartition the projected rows by their keys.
    """
    agg_inputs = {
        name: spec[1] for name, spec in agg_specs.items() if isinstance(spec, tuple)
    }
    agg_exprs = [
        (spec[0](name) if name in agg_inputs else spec).alias(name)
        for name, spec in agg_specs.items()
    ]
    projected_df = project(rows, {**keys, **inputs, **agg_inputs})
    return (
        (choose(projected_df) if choose else projected_df)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def timestamped_value(value: Column, at: Column) -> Column:
    """Return `struct(at, value)`, or null if `value` is null, so that `min` selects the earliest non-null value."""
    return when(value.isNotNull(), struct(at.alias("at"), value.alias("value")))


def earliest(value: str, at: str = "at") -> Column:
    """Return the earliest non-null value, breaking ties by the smallest value."""
    return expr(f"min(if({value} IS NULL, NULL, struct({at}, {value}))).{value}")


def min_value_at_min_rank(value: Column, rank: Column) -> Column:
    """Return the smallest non-null value among the rows with the minimum rank, or null if there is none."""
    sort_key = struct(
        rank.alias("rank"), value.isNull().alias("absent"), value.alias("value")
    )
    return F.min(when(rank.isNotNull(), sort_key))["value"]


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a double column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(amount), lit(0.0))
