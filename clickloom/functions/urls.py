"""Extract parts of page and request URLs. They are often relative or malformed, so no URL parser is used."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from clickloom.functions.params import string_param
from clickloom.functions.values import non_empty


def strip_query(url: Column) -> Column:
    """Return the part of the URL before the first '?'."""
    return substring_index(url, "?", 1)


def extract_path(url: Column) -> Column:
    """Return the part of the URL before the first '?', or null if it is empty."""
    return non_empty(strip_query(url))


def path_param(key: str) -> Column:
    """Apply `extract_path` to an event parameter."""
    return extract_path(string_param(key))


def extract_host(path: Column) -> Column:
    """Return the ASCII-lowercased host between the first '://' and the next '/', ':' or '#'; null without '://'."""
    host = when(path.contains("://"), regexp_extract(path, "://([^/:#]*)", 1))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def normalize_endpoint(url: Column) -> Column:
    """Strip the query string and fragment, and replace all-digit path segments with ':id'."""
    return regexp_replace(
        substring_index(strip_query(url), "#", 1), r"(?<=/)[0-9]+(?=/|\z)", ":id"
    )
