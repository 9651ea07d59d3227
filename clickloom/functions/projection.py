"""Efficient projections for large numbers of lookup expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import least

_MAX_INLINED_COLUMNS = 12


def project(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select `columns`, aliased by their keys. All columns must have orderable types.

    Spark inlines a projection into one generated method, which the JVM is slow to compile and only interprets
    above 8 kB. Subexpression elimination moves a repeated expression into its own method, so wide projections
    reference each expression twice.
    """
    is_wide = len(columns) > _MAX_INLINED_COLUMNS
    return df.select(
        *[
            (least(column, column) if is_wide else column).alias(name)
            for name, column in columns.items()
        ]
    )
