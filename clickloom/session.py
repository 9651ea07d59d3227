"""Spark session setup, with configuration tuned for these jobs.

The settings only affect performance; the jobs produce the same results on any session.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps each overridden (session, key) to its original value, followed by the active overrides in order of entry.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("clickloom").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings and restore them on exit.

    Contexts may overlap across threads: the original value is restored only when its last override exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_temporary_setting(spark, key, value))
        yield


@contextmanager
def _temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _conf_overrides_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        values_by_token = _conf_overrides.setdefault(
            (spark, key), {None: previous_value}
        )
        values_by_token[token] = value
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del values_by_token[token]
            *earlier_values, latest_value = values_by_token.values()
            if not earlier_values:
                del _conf_overrides[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
