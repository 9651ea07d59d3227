"""Predicates, fallbacks and rounding for values that may be missing or NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, isnan, lit, nullif, when


def sql_literal(text: str | None) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_finite(number: Column) -> Column:
    """Return whether the number is finite. NaN returns false because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def non_empty(text: Column) -> Column:
    """Replace empty strings with null. Browsers report missing strings as either '' or null."""
    return nullif(text, lit(""))


def non_zero(number: Column) -> Column:
    """Replace 0 and NaN with null. Browsers report missing numbers as 0, NaN or null."""
    return when((number != 0) & ~isnan(number), number)


def nearest_integer(number: Column) -> Column:
    """Round to the nearest bigint, with ties toward positive infinity as in JavaScript; null if out of range."""
    floored = floor(number)
    return when(
        (number >= -(2.0**63)) & (number < 2.0**63),
        floored + (number - floored >= 0.5).cast("long"),
    )
