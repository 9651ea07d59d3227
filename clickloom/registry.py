"""Discover named queries: the `query_<name>(spark, sf_dir)` functions in the `plans` and `streaming` packages."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom import plans, streaming

_QUERY_PREFIX = "query_"


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions keyed by name, in alphabetical order."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            queries |= {
                name.removeprefix(_QUERY_PREFIX): query
                for name, query in members.items()
                if name.startswith(_QUERY_PREFIX)
            }
    return dict(sorted(queries.items()))
