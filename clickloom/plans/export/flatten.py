"""Flattened views of the nested export, for consumers that cannot query arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    lit,
    posexplode,
    struct,
    when,
)

from clickloom.functions.params import (
    int_param,
    lenient_number_param,
    number_param,
    text_param,
    user_property,
)
from clickloom.functions.projection import project
from clickloom.functions.times import (
    PACIFIC,
    date_in_zone,
    event_date,
    event_time,
    from_millis,
)
from clickloom.functions.urls import path_param
from clickloom.operators.joins import union_all
from clickloom.plans.sessions.rollup import unique_session_id
from clickloom.plans.vitals.readings import event_target
from clickloom.sources.inputs import read_events

SCOPES = {"event": "event_params", "user": "user_properties"}


def explode_entries(events: DataFrame, array_col: str, *extra_cols: str) -> DataFrame:
    """Explode a key-value array into one row per entry, passing through `extra_cols`.

    `is_first` flags the first occurrence of each key, which is the entry a key lookup returns.
    """
    # `array_position` cannot match null, but it can match a struct with a null field.
    key, keys = col("entry.key"), col("keys")
    first_position = when(key.isNotNull(), array_position(keys, key)).otherwise(
        array_position(arrays_zip(keys), struct(key.alias("keys")))
    )
    return (
        events.select(*extra_cols, array_col, col(f"{array_col}.key").alias("keys"))
        .select(*extra_cols, "keys", posexplode(array_col).alias("position", "entry"))
        .select(
            *extra_cols,
            (col("position") + 1).alias("entry_no"),
            key.alias("param_key"),
            "entry.value.*",
            (first_position == col("position") + 1).alias("is_first"),
        )
    )


def unnest_event_params(events: DataFrame) -> DataFrame:
    """Return one row per event parameter and user property, preserving duplicate keys and events."""
    id_cols = ("event_name", "event_timestamp", "user_pseudo_id", "scope")
    scope_dfs = [
        explode_entries(events.withColumn("scope", lit(scope)), name, *id_cols)
        for scope, name in SCOPES.items()
    ]
    return union_all(scope_dfs)


def events_flatten(events: DataFrame) -> DataFrame:
    """Flatten each event into one wide, typed row. Missing or unparseable values become null instead of raising."""
    columns = {
        "event_name": col("event_name"),
        "user_pseudo_id": col("user_pseudo_id"),
        "event_at": event_time(),
        "event_date": event_date(),
        "date_pt": date_in_zone(event_time(), PACIFIC),
        "ga_session_id": int_param("ga_session_id"),
        "unique_session_id": unique_session_id(
            col("user_pseudo_id"), int_param("ga_session_id")
        ),
        "page_path": path_param("page_location"),
        "page_type": text_param("page_type"),
        "session_engaged": lenient_number_param("session_engaged"),
        "page_timestamp": from_millis(number_param("page_timestamp")),
        "debug_target": event_target(),
        "customer_group_name": user_property("customer_group_name"),
        "device_browser": col("device.web_info.browser"),
        "country": col("geo.country"),
    }
    return project(events, columns)


def query_event_params_unnest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return event parameters and user properties as a long-format key-value table."""
    return unnest_event_params(read_events(spark, sf_dir))


def query_events_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return events as wide, typed rows."""
    return events_flatten(read_events(spark, sf_dir))
