"""Strict RFC 8259 JSON parsing without size or depth limits. Duplicate keys keep the last value.

`from_json` and `get_json_object` accept single quotes and do not distinguish the number 5 from the string '5'.
Spark's variant parser is strict and preserves types, so it handles nearly all input in the JVM. However, it rejects
some valid JSON: duplicate keys, deep nesting, and very long numbers, keys or strings. Only the input it rejects
falls back to `unbounded_json`.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from clickloom.functions import unbounded_json

# Common syntax errors, matched after well-formed string literals have been replaced with `s`.
_SYNTAX_ERROR_PATTERNS = {
    "quotes are written as HTML entities": r'^[^"]*&(?:quot|#34);',
    "single quotes": r"^[^\"]*'",
    "comment": r'^[^"]*/[*/]',
    "invalid escape in a string": r'^[^"]*"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+\\(?!\z)',
    "raw line break or control character in a string": r'^[^"]*"[^\x00-\x1f]*[\x00-\x1f]',
    "unterminated string": '"',
    "trailing comma": r",\s*[}\]]",
    "missing value": r":\s*[,}\]]",
    "NaN, Infinity or undefined": "NaN|Infinity|undefined",
    "number with a leading zero": r"(?:^|[\s:,\[])-?0[0-9]",
    "missing comma, or text after the value": r"[}\]s]\s*[^\s,:}\]]",
}


def filter_invalid_json(df: DataFrame, json_col: str) -> DataFrame:
    """Return the rows where `json_col` is not exactly one valid JSON value."""
    return df.where(_parse_variant(col(json_col)).isNull()).where(
        ~unbounded_json.is_json(col(json_col))
    )


def is_json(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value, or null for null input. Cannot be used inside a lambda."""
    return when(
        text.isNotNull(),
        unbounded_json.is_json(
            when(_parse_variant(text).isNull(), text).otherwise("0")
        ),
    )


def with_json_fields(
    df: DataFrame, json_col: str, output_col: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Extract fields from `json_col` into the struct `output_col`, null unless the input is exactly one JSON object.

    `field_types` maps dotted, case-sensitive paths to types. Each field is named after the last segment of its path
    and is null if the value is missing or has the wrong type, although quoted integers are accepted. A final field,
    `fits`, is false if an array or struct field has a non-null value of another type.
    """
    paths = {path.rpartition(".")[2]: path for path in field_types}
    schema = StructType.fromDDL(
        "".join(f"{field} {field_types[path]}, " for field, path in paths.items())
        + "fits boolean"
    )
    variant = col(f"_{output_col}_variant")
    parsed = col(output_col)
    fields = struct(
        *[
            _extract_field(variant, path, schema[field].dataType).alias(field)
            for field, path in paths.items()
        ]
    )
    type_checks = [
        parsed[field].isNotNull() | _cast_at_path(variant, path, "string").isNull()
        for field, path in paths.items()
        if isinstance(schema[field].dataType, ArrayType | StructType)
    ]
    native_result = when(
        try_variant_get(variant, "$[0]", "struct<>").isNotNull(), fields
    )
    fallback_result = unbounded_json.extract_json_fields(
        when(variant.isNull(), col(json_col)), paths, schema
    )
    return (
        df.withColumn(f"_{output_col}_variant", _parse_variant(col(json_col)))
        .withColumn(output_col, native_result)
        .withColumn(
            output_col,
            coalesce(
                parsed.withField("fits", reduce(and_, type_checks, lit(True))),
                fallback_result,
            ),
        )
        .drop(f"_{output_col}_variant")
    )


def describe_syntax_error(text: Column) -> Column:
    """Return a short description of the syntax error in text returned by `filter_invalid_json`."""
    masked_text = regexp_replace(text, rf'\G([^"]*+){unbounded_json.STRING}', "$1s")
    has_unclosed_brackets = regexp_count(masked_text, lit(r"[{\[]")) > regexp_count(
        masked_text, lit(r"[}\]]")
    )
    return coalesce(
        *[
            when(masked_text.rlike(pattern), reason)
            for reason, pattern in _SYNTAX_ERROR_PATTERNS.items()
        ],
        when(
            has_unclosed_brackets, "text ends before its brackets are closed"
        ).otherwise("unexpected token"),
    )


def _parse_variant(text: Column) -> Column:
    """Parse `text` into a variant with its value at `$[0]`, or return null if the parser rejects it.

    The parser stops after one value. To detect trailing content, the text is wrapped in an array with its own hash
    as a sentinel second element. Trailing content either invalidates the array or shifts the sentinel, which
    cannot be forged because the text would have to contain its own hash.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    # Filtering a single-element array lets the check and the result share one parse.
    return get(
        F.filter(
            array(wrapped),
            lambda pair: try_variant_get(pair, "$[1]", "string") == sentinel,
        ),
        0,
    )


def _cast_at_path(variant: Column, path: str, data_type: str) -> Column:
    return try_variant_get(variant, f"$[0].{path}", data_type)


def _extract_field(variant: Column, path: str, data_type: DataType) -> Column:
    # Read integer fields as strings first, because a direct cast would coerce 1.5 and true to integers.
    value = _parse_integers(
        _cast_at_path(
            variant, path, data_type.simpleString().replace("bigint", "string")
        ),
        data_type,
    )
    allowed_types = {StringType(): ["STRING"], LongType(): ["STRING", "BIGINT"]}.get(
        data_type
    )
    return (
        when(
            schema_of_variant(_cast_at_path(variant, path, "variant")).isin(
                allowed_types
            ),
            value,
        )
        if allowed_types
        else value
    )


def _parse_integers(value: Column, data_type: DataType) -> Column:
    """Recursively parse strings where `data_type` expects a bigint. Invalid integers become null."""
    if isinstance(data_type, LongType):
        return when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("long"))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _parse_integers(element, data_type.elementType)
        )
    for field in data_type if isinstance(data_type, StructType) else []:
        if "bigint" in field.dataType.simpleString():
            value = value.withField(
                field.name, _parse_integers(value[field.name], field.dataType)
            )
    return value
