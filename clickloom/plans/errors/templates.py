"""Mine message templates to group exceptions that share a cause but differ in message text.

Variable tokens (quoted text, URLs, anything containing a digit) are masked, and stack frames are removed.
Identifiers look like ordinary words, so they are detected by frequency: among distinct masked messages with the
same error class and token count, constant tokens recur at their position far more often than identifiers do.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from clickloom.events import has_event_name
from clickloom.functions.params import text_param
from clickloom.functions.times import from_micros
from clickloom.operators.joins import skew_join, with_group_totals
from clickloom.scratch import materialize
from clickloom.sources.inputs import read_events

WILDCARD = "<*>"

_STACK_FRAME_PATTERN = r"\n[ \t]*+(?:at [^\n]*+|[^\s@]*+@\S+:[0-9]+[^\n]*+)"
_QUOTED_TEXT_PATTERN = r"""(?<![\p{L}\p{N}])(?:'[^'\n]*+'|"[^"\n]*+"|`[^`\n]*+`|[„“«‘][^„“”«»‘’\n]*+[“”»’])"""
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)(?=\S*?(?:[0-9]|://))\S++"


def mask_message(message: Column) -> Column:
    """Lowercase the message, mask variable tokens and collapse whitespace. Bare HTTP statuses stay distinct."""
    text = regexp_replace(lower(message), _STACK_FRAME_PATTERN, "")
    for pattern, replacement in (
        (_QUOTED_TEXT_PATTERN, WILDCARD),
        (_VARIABLE_TOKEN_PATTERN, WILDCARD),
        (r"\s+", " "),
    ):
        text = regexp_replace(text, pattern, replacement)
    return when(
        message.rlike(r"^\s*[0-9]{1,3}\s*\z"), regexp_replace(message, r"\s", "")
    ).otherwise(trim(text))


def learn_templates(masked_messages: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return (`shape_id`, `template`) for distinct masked messages (`shape_id`, `shape`).

    A token becomes a wildcard if the median token frequency in its message is at least `min_variants` times its own.
    """
    tokens = masked_messages.select(
        "shape_id",
        xxhash64(
            regexp_extract("shape", r"^\S+: ", 0), regexp_count("shape", lit(" "))
        ).alias("family"),
        posexplode(split("shape", " ")).alias("position", "word"),
    )
    tokens_with_support = with_group_totals(
        tokens, ["family", "position", "word"], support=count("*")
    )
    messages = tokens_with_support.groupBy("shape_id").agg(
        sort_array(collect_list(struct("position", "word", "support"))).alias("words")
    )
    with_median = messages.withColumn(
        "median", expr("sort_array(words.support)[int((size(words) - 1) / 2)]")
    )
    template_tokens = transform(
        "words",
        lambda token: when(
            token.support * min_variants > col("median"), token.word
        ).otherwise(WILDCARD),
    )
    return with_median.select(
        "shape_id", array_join(template_tokens, " ").alias("template")
    )


def error_message_templates(events: DataFrame) -> DataFrame:
    """Return occurrence, visitor and distinct message counts, an example and first/last seen times per template."""
    user_message_stats = materialize(
        events.where(has_event_name("exception"))
        .groupBy(text_param("error_message").alias("message"), "user_pseudo_id")
        .agg(
            count("*").alias("occurrences"),
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
        )
        .where("message IS NOT NULL")
        .withColumn("shape", mask_message(col("message")))
        .withColumn("shape_id", unhex(sha2("shape", 256)))
    )
    templates = learn_templates(
        user_message_stats.select("shape_id", "shape").distinct()
    )
    return (
        skew_join(user_message_stats, templates, ["shape_id"])
        .groupBy("template")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count_distinct("user_pseudo_id").alias("visitors"),
            count_distinct("message").alias("distinct_messages"),
            F.min("message").alias("example_message"),
            from_micros(F.min("first_at")).alias("first_seen_at"),
            from_micros(F.max("last_at")).alias("last_seen_at"),
        )
    )


def query_error_message_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exceptions by learned message template."""
    return error_message_templates(read_events(spark, sf_dir))
