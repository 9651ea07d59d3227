"""Detect malformed JSON-LD in page snapshots. Search engines silently ignore a block that is not valid JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    count_distinct,
    explode_outer,
    lit,
    posexplode,
    timestamp_micros,
    unix_micros,
    when,
)

from clickloom.functions.markup import extract_jsonld_blocks
from clickloom.functions.strict_json import (
    is_json,
    describe_syntax_error,
    filter_invalid_json,
)
from clickloom.functions.urls import strip_query
from clickloom.operators.timeline import collapse_state_runs
from clickloom.sources.inputs import read_table, spread


def jsonld_errors(snapshots: DataFrame) -> DataFrame:
    """Return one exception record per malformed, non-blank JSON-LD block; `block_no` counts all blocks."""
    indexed_blocks = posexplode(extract_jsonld_blocks(col("html"))).alias(
        "position", "block"
    )
    return (
        filter_invalid_json(
            snapshots.select("snapshot_id", "url", indexed_blocks).where("block != ''"),
            "block",
        )
        .select(
            "snapshot_id",
            "url",
            (col("position") + 1).alias("block_no"),
            lit("jsonld").alias("error_type"),
            concat(lit("SyntaxError: "), describe_syntax_error(col("block"))).alias(
                "error_message"
            ),
        )
        .withColumn("description", concat(lit("JSON-LD: "), "error_message"))
    )


def jsonld_breakage_periods(snapshots: DataFrame) -> DataFrame:
    """Collapse each page's consecutive snapshots with malformed JSON-LD into periods, with the time of each fix."""
    blocks = snapshots.where("html != ''").select(
        "snapshot_id",
        strip_query(col("url")).alias("page_path"),
        unix_micros("captured_at").alias("at"),
        explode_outer(array_remove(extract_jsonld_blocks(col("html")), "")).alias(
            "block"
        ),
    )
    page_states = (
        blocks.withColumn("broken_id", when(~is_json(col("block")), col("snapshot_id")))
        .groupBy("page_path", "at")
        .agg(count_distinct("broken_id").alias("snapshots"))
        .withColumn("is_broken", col("snapshots") > 0)
    )
    return (
        collapse_state_runs(
            page_states,
            ["page_path"],
            "is_broken",
            F.sum("snapshots").alias("broken_snapshots"),
        )
        .where("is_broken")
        .select(
            "page_path",
            timestamp_micros("first_at").alias("broken_from"),
            timestamp_micros("last_at").alias("last_broken_at"),
            timestamp_micros("next_at").alias("fixed_at"),
            "broken_snapshots",
        )
    )


def query_jsonld_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report malformed JSON-LD blocks in page snapshots."""
    return jsonld_errors(
        spread(read_table(spark, sf_dir, "page_snapshots"), "snapshot_id")
    )


def query_jsonld_breakage_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report when each page's JSON-LD became invalid and when it was fixed."""
    return jsonld_breakage_periods(
        spread(read_table(spark, sf_dir, "page_snapshots"), "snapshot_id")
    )
