"""Normalize browser error-listener payloads into exception records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, to_json, when

from clickloom.functions.values import non_empty, non_zero
from clickloom.sources.inputs import read_table

# Maps each error event field to a function that converts its unset value (empty string or zero) to null.
_EVENT_FIELDS = {
    "message": non_empty,
    "filename": non_empty,
    "lineno": non_zero,
    "colno": non_zero,
    "error": non_empty,
}
_RESOURCE = "Resource"
_COMPACT_JSON_OPTIONS = {"ignoreNullFields": "true"}


def normalize_browser_errors(captures: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one exception record per `error_id`, passing through `extra_cols`.

    A listener payload can be an element that failed to load, plain text, empty, an error event, an event
    wrapped by a library, or an arbitrary object. `error_object_type` records the payload type.
    """
    payload_type = col("kind")
    is_resource = payload_type == _RESOURCE
    has_event = payload_type.isin("Event", "Intercepted Event", "Object")
    classified = captures.withColumn(
        "kind",
        when(non_empty(col("node_name")).isNotNull(), _RESOURCE)
        .when(non_empty(col("message_text")).isNotNull(), "Message")
        .when(col("error_event").isNull(), "Unknown")
        .when(non_empty(col("error_event.filename")).isNotNull(), "Event")
        .when(col("original_event").isNotNull(), "Intercepted Event")
        .otherwise("Object"),
    )

    def get_event_field(name: str) -> Column:
        value = col(f"error_event.{name}")
        use_original = (payload_type == "Intercepted Event") & _EVENT_FIELDS[name](
            value
        ).isNull()
        return when(use_original, col(f"original_event.{name}")).when(has_event, value)

    message = (
        when(is_resource, concat(lit("Load "), "node_name", lit(" tag error")))
        .when(payload_type == "Message", col("message_text"))
        .when(payload_type == "Unknown", "Unknown")
        .when(payload_type == "Object", to_json("error_event", _COMPACT_JSON_OPTIONS))
        .otherwise(get_event_field("message"))
    )
    filename = when(is_resource, coalesce(non_empty(col("src")), "href")).otherwise(
        get_event_field("filename")
    )
    records = classified.select(
        "error_id",
        *extra_cols,
        when(is_resource, "network").otherwise("javascript").alias("error_type"),
        when(is_resource, col("node_name"))
        .otherwise(payload_type)
        .alias("error_object_type"),
        message.alias("error_message"),
        filename.alias("error_filename"),
        *[
            get_event_field(name).alias(f"error_{name}")
            for name in ("lineno", "colno", "error")
        ],
        when(has_event, to_json("error_event", _COMPACT_JSON_OPTIONS)).alias(
            "error_data"
        ),
    )
    return records.dropDuplicates(["error_id"]).withColumns(
        {"description": error_description(), "fatal": lit(False)}
    )


def error_description() -> Column:
    """Build a one-line error summary, such as 'Javascript: app.js: L3 C9: x is undefined'."""
    filename = non_empty(col("error_filename"))
    message = non_empty(col("error_message"))
    line = concat(lit("L"), non_zero(col("error_lineno")).cast("string"))
    column = concat(lit("C"), non_zero(col("error_colno")).cast("string"))
    position = when(line.isNotNull(), concat_ws(" ", line, column))
    return when(
        col("error_type") == "network", concat_ws(" ", message, filename)
    ).otherwise(concat_ws(": ", lit("Javascript"), filename, position, message))


def query_normalize_browser_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert raw error-listener captures to exception records."""
    return normalize_browser_errors(read_table(spark, sf_dir, "browser_errors"))
