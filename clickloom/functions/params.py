"""Typed lookups in an event's key-value arrays.

A lookup uses the first entry with a matching key. The value is stored in one of three fields (string, integer,
double). The collector infers the type from each value, so the field can vary for the same key. A missing array,
key, value or field returns null.

Lookups use `array_position` rather than `filter` because lambdas are interpreted and break whole-stage code
generation, which makes a wide projection several times slower. Each lookup indexes the array of a single field, so
a query that needs only numbers never reads the large string values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nanvl

from clickloom.functions.values import sql_literal

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _param_value_sql(key: str, value_type: str, array_col: str = "event_params") -> str:
    return f"get({array_col}.value.{value_type}_value, int(array_position({array_col}.key, {sql_literal(key)})) - 1)"


def _fallback_sql(primary: str, fallback: str) -> str:
    """Build a null fallback that, unlike `coalesce`, lets Spark evaluate the shared key lookup only once."""
    return f"if({primary} IS NULL, {fallback}, {primary})"


def string_param(key: str) -> Column:
    """Return the string value of an event parameter."""
    return expr(_param_value_sql(key, "string"))


def int_param(key: str) -> Column:
    """Return the integer value of an event parameter."""
    return expr(_param_value_sql(key, "int"))


def double_param(key: str) -> Column:
    """Return the double value of an event parameter."""
    return expr(_param_value_sql(key, "double"))


def text_param(key: str) -> Column:
    """Return the string value, or else the integer as a string. Page type 404 and HTTP statuses arrive as integers."""
    return expr(
        _fallback_sql(
            _param_value_sql(key, "string"), f"string({_param_value_sql(key, 'int')})"
        )
    )


def number_param(key: str) -> Column:
    """Return the double value, falling back to the integer. Whole-number measurements arrive as integers."""
    return expr(
        _fallback_sql(
            _param_value_sql(key, "double"), f"double({_param_value_sql(key, 'int')})"
        )
    )


def lenient_number_param(key: str) -> Column:
    """Like `number_param`, but also fall back to the string value if it parses as a decimal number."""
    parsed_string = f"double(regexp_substr({_param_value_sql(key, 'string')}, {sql_literal(_DECIMAL)}))"
    return expr(
        _fallback_sql(
            _param_value_sql(key, "double"),
            f"coalesce(double({_param_value_sql(key, 'int')}), {parsed_string})",
        )
    )


def user_property(key: str) -> Column:
    """Return the string value of a user property."""
    return expr(_param_value_sql(key, "string", "user_properties"))


def is_engaged() -> Column:
    """Return whether the event marks its session as engaged. The result is never null."""
    return coalesce(
        nanvl(lenient_number_param("session_engaged"), lit(0.0)) > 0, lit(False)
    )
