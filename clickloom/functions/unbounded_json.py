"""An RFC 8259 JSON parser with no limits on nesting depth or the length of numbers, keys and strings.

This is the slow fallback for the few inputs that Spark's parser rejects. Python's `json` module is unsuitable
because it is recursive and accepts NaN.
"""

import json
import re
import sys
from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LITERAL = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false"
_TOKEN = re.compile(rf"(?P<string>{STRING})|(?P<word>{_LITERAL})|null|[^ \t\n\r]")
_INTEGER = re.compile(r"(-?)0*([0-9]{1,19})")


class RawLiteral(str):
    """The source text of a number, `true` or `false`."""


_VALUE_PARSERS = {
    "string": json.loads,
    "word": RawLiteral,
    "null": lambda _: None,
    "{": lambda _: {},
    "[": lambda _: [],
}


def parse(text: str) -> list:
    """Parse JSON into a single-element list, or an empty list if invalid. Duplicate keys keep the last value."""
    stack = [[]]
    key = None
    expected = set(_VALUE_PARSERS)
    for token in _TOKEN.finditer(text):
        token_type = token.lastgroup or token[0]
        in_object = isinstance(stack[-1], dict)
        if token_type == "string" and "key" in expected:
            key, expected = json.loads(token[0]), {":"}
        elif token_type not in expected:
            return []
        elif token_type in (",", ":"):
            expected = (
                {"key"} if token_type == "," and in_object else set(_VALUE_PARSERS)
            )
        elif token_type in ("}", "]"):
            stack.pop()
            expected = _expected_tokens_after_value(stack)
        else:
            value = _VALUE_PARSERS[token_type](token[0])
            if in_object:
                stack[-1][key] = value
            else:
                stack[-1].append(value)
            if token_type in ("{", "["):
                stack.append(value)
                expected = {"key", "}"} if token_type == "{" else {*_VALUE_PARSERS, "]"}
            else:
                expected = _expected_tokens_after_value(stack)
    return [] if expected else stack[0]


def _expected_tokens_after_value(stack: list) -> set[str]:
    return (
        {",", "}" if isinstance(stack[-1], dict) else "]"} if len(stack) > 1 else set()
    )


def is_json(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value. Null input returns false."""

    @arrow_udf(BooleanType())
    def check_json(texts: pa.Array) -> pa.Array:
        return pa.array(
            [bool(parse(text or "")) for text in texts.to_pylist()], pa.bool_()
        )

    return check_json(text)


def extract_json_fields(
    text: Column, paths: Mapping[str, str], schema: StructType
) -> Column:
    """Build the struct described in `strict_json.with_json_fields`: one field per path, plus `fits`."""
    arrow_type = to_arrow_type(schema)

    def extract_fields(text: str | None) -> dict | None:
        parsed = parse(text) if text else []
        if not parsed or not isinstance(parsed[0], dict):
            return None
        fields = {"fits": True}
        for name, path in paths.items():
            value = parsed[0]
            data_type = schema[name].dataType
            for key in path.split("."):
                value = value.get(key) if isinstance(value, dict) else None
            is_unquoted_text = isinstance(data_type, StringType) and isinstance(
                value, RawLiteral
            )
            fields[name] = None if is_unquoted_text else _cast(value, data_type)
            if (
                isinstance(data_type, ArrayType | StructType)
                and value is not None
                and fields[name] is None
            ):
                fields["fits"] = False
        return fields

    @arrow_udf(schema)
    def extract_fields_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_fields(text) for text in texts.to_pylist()], arrow_type
        )

    return extract_fields_udf(text)


def _cast(value: object, data_type: DataType) -> object:
    match value, data_type:
        case dict(), StructType():
            return {
                field.name: _cast(value.get(field.name), field.dataType)
                for field in data_type
            }
        case list(), ArrayType():
            return [_cast(element, data_type.elementType) for element in value]
        case str(), StringType():
            return value.encode(errors="replace")
        case str(), LongType() if int_match := _INTEGER.fullmatch(value):
            number = int(int_match[1] + int_match[2])
            return number if -(2**63) <= number < 2**63 else None
        case str(), DoubleType():
            try:
                return float(value)
            except ValueError:
                return None
    return None
