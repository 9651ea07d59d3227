"""Attribute purchases to the channels of the visitor's sessions. Both reports read the sessions table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    substr,
    try_divide,
    unix_micros,
    when,
)

from clickloom.events import SESSION_KEYS
from clickloom.functions.aggregates import sum_or_zero
from clickloom.functions.times import DAY
from clickloom.operators.joins import union_all
from clickloom.operators.markov import LOST, START, WON, removal_effects
from clickloom.operators.timeline import Timeline, count_before, following, previous
from clickloom.plans.sessions.reports import CHANNEL_DEFAULTS, channel
from clickloom.plans.sessions.rollup import reached_stage, user_sessions
from clickloom.scratch import materialize
from clickloom.sources.inputs import read_events

# Prevents a medium named 'start' or 'won' from colliding with the Markov chain's reserved states.
_MEDIUM_STATE_PREFIX = "medium:"


def _extract_touchpoints(sessions: DataFrame) -> DataFrame:
    return sessions.where("session_start_timestamp IS NOT NULL").select(
        *SESSION_KEYS,
        unix_micros("session_start_timestamp").alias("at"),
        channel("medium").alias("medium"),
        reached_stage("purchase").alias("bought"),
        coalesce("session_purchase_revenue_in_usd", lit(0.0)).alias("revenue"),
    )


def attribute_revenue(sessions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Attribute revenue to each medium using the first-touch, last-non-direct and linear models.

    A purchase's touchpoints are its own session and the visitor's sessions in the preceding `lookback_days`.
    Joining purchases to touchpoints would be quadratic for very active visitors. Instead, each purchase adds a
    marker row at the start of its lookback window, used to find the first touchpoint and the touchpoint count.
    """
    lookback_micros = lookback_days * DAY
    session_flags = when(col("bought"), lit([True, False])).otherwise(lit([True]))
    rows = _extract_touchpoints(sessions).withColumn(
        "is_session", explode(session_flags)
    )
    is_session = col("is_session")
    is_marker = ~col("is_session")
    is_purchase = is_session & col("bought")
    rows = rows.withColumn(
        "at", when(is_session, col("at")).otherwise(col("at") - lookback_micros)
    )

    is_non_direct = is_session & (col("medium") != CHANNEL_DEFAULTS["medium"])
    timeline_rows = materialize(
        Timeline.of(rows, ["user_pseudo_id"], ["at", "is_session", "ga_session_id"])
        .add(
            position=count_before(is_session),
            next_medium=following(when(is_session, col("medium"))),
            last_tagged=previous(when(is_non_direct, struct("at", "medium"))),
        )
        .transform(
            lambda df: df.withColumn(
                "first_position",
                F.min("position").over(Window.partitionBy(*SESSION_KEYS)),
            )
        )
        .rows
    )

    inherits_medium = ~is_non_direct & (
        col("last_tagged.at") >= col("at") - lookback_micros
    )
    last_non_direct = when(inherits_medium, col("last_tagged.medium")).otherwise(
        col("medium")
    )
    purchases = timeline_rows.where(is_purchase)
    credits_by_model = {
        "first_touch_usd": timeline_rows.where(is_marker).select(
            col("next_medium").alias("medium"), "revenue"
        ),
        "last_non_direct_usd": purchases.select(
            last_non_direct.alias("medium"), "revenue"
        ),
        "linear_usd": _linear_attribution(purchases, timeline_rows.where(is_session)),
    }
    return (
        union_all(
            [
                credits.withColumn("rule", lit(model))
                for model, credits in credits_by_model.items()
            ]
        )
        .groupBy("medium")
        .agg(
            *[
                sum_or_zero(when(col("rule") == model, col("revenue"))).alias(model)
                for model in credits_by_model
            ]
        )
    )


def _linear_attribution(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Split each purchase evenly over sessions `first_position` to `position`, returning (`medium`, `revenue`) rows.

    The range is decomposed into dyadic intervals: aligned blocks of 1, 2, 4... sessions, at most two per size.
    Each session belongs to one block of each size. Shares are added and never subtracted, so a very large or
    NaN revenue affects only that purchase's touchpoints.
    """
    block_keys = ["user_pseudo_id", "size", "block"]
    # Session numbers are 1-based here, so blocks larger than a session's number are never needed.
    block_sizes = expr(
        "explode(transform(sequence(0, int(log2(position + 1.5))), level -> shiftleft(1L, level)))"
    )
    start = expr("(first_position + size) DIV size")
    end = expr("(position + 2) DIV size")
    boundary_blocks = array_compact(
        array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
    )
    block_shares = (
        purchases.withColumn("size", block_sizes)
        .where(start < end)
        .withColumn("block", explode(boundary_blocks))
        .groupBy(*block_keys)
        .agg(expr("sum(revenue / (position - first_position + 1)) AS share"))
    )
    touchpoints = sessions.withColumn("size", block_sizes).withColumn(
        "block", expr("(position + 1) DIV size")
    )
    medium_counts = touchpoints.groupBy(*block_keys, "medium").count()
    return medium_counts.join(block_shares, block_keys).selectExpr(
        "medium", "count * share AS revenue"
    )


def count_journey_transitions(sessions: DataFrame) -> DataFrame:
    """Count state transitions in visitor journeys. A purchase ends a journey as a conversion and starts a new one."""
    state = concat(lit(_MEDIUM_STATE_PREFIX), "medium")
    timeline_rows = (
        Timeline.of(
            _extract_touchpoints(sessions).drop("revenue"),
            ["user_pseudo_id"],
            ["at", "ga_session_id"],
        )
        .add(
            came_from=previous(when(col("bought"), START).otherwise(state)),
            next_at=following(col("at")),
        )
        .rows
    )

    def make_edge(source: Column, target: Column) -> Column:
        return struct(source.alias("source"), target.alias("target"))

    end_state = when(col("bought"), WON).when(col("next_at").isNull(), LOST)
    edges = timeline_rows.select(
        inline(
            array(
                make_edge(coalesce("came_from", lit(START)), state),
                make_edge(state, end_state),
            )
        )
    )
    return (
        edges.where("target IS NOT NULL")
        .groupBy("source", "target")
        .agg(count("*").alias("steps"))
    )


def channel_removal_effects(sessions: DataFrame) -> DataFrame:
    """Compute the drop in conversion probability from removing each medium, and allocate conversions proportionally."""
    transitions = materialize(count_journey_transitions(sessions))
    effects = removal_effects(transitions)
    total_conversions = (
        transitions.where(col("target") == WON).agg(F.sum("steps")).scalar()
    )
    share = try_divide("effect", effects.agg(F.sum("effect")).scalar())
    return effects.select(
        substr("state", lit(len(_MEDIUM_STATE_PREFIX) + 1)).alias("medium"),
        col("effect").alias("removal_effect"),
        coalesce(total_conversions * share, lit(0.0)).alias("conversions"),
    )


def query_revenue_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue by medium under three attribution models."""
    return attribute_revenue(user_sessions(read_events(spark, sf_dir)))


def query_channel_removal_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return conversions by medium under Markov-chain attribution."""
    return channel_removal_effects(user_sessions(read_events(spark, sf_dir)))
