"""Column helpers shared by the operators. All of them run inside the JVM."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    inline,
    lit,
    transform,
    translate,
)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` or its lambdas reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested value as a single literal, since `F.lit` would add every element to the query plan."""
    return from_json(lit(json.dumps(value)), data_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of `struct` to `df` as columns, dropping existing columns with the same names.

    The struct is evaluated once per row. Expanding it with a projection would re-evaluate it for every filter on
    one of its fields.
    """
    names = df.select(struct).schema[0].dataType.names
    rename_map = {unique_column_name(df, name): name for name in names}
    return (
        df.select("*", inline(array(struct)).alias(*rename_map))
        .drop(*names)
        .withColumnsRenamed(rename_map)
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Select `text` and pack the full row into a struct, so added columns cannot overwrite the originals."""
    return documents.select("text", F.struct("*").alias("document"))


def unpack_documents(df: DataFrame) -> DataFrame:
    """Restore the original columns packed by `pack_documents`."""
    return df.select("document.*")
