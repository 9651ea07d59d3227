"""Checkout reports: funnel drop-off, abandoned cart recovery and order revenue."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    struct,
    try_subtract,
    when,
)

from clickloom.events import (
    SHOPPING_STAGES,
    SESSION_KEYS,
    has_event_name,
    select_session_events,
)
from clickloom.functions.aggregates import sum_or_zero
from clickloom.functions.params import string_param
from clickloom.functions.times import DAY, event_date, from_micros, seconds_between
from clickloom.functions.values import non_empty
from clickloom.operators.percentiles import percentiles, value_counts
from clickloom.operators.timeline import Timeline, count_before, following
from clickloom.plans.sessions.rollup import aggregate_sessions
from clickloom.sources.inputs import read_events

CHECKOUT_STEPS = (
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "add_shipping_info",
    "add_billing_info",
    "purchase",
)


def funnel_step_times(events: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    """Return one row per visit with the time, in microseconds, it reached each of the distinct `steps` in order.

    A step's time is that of its earliest event at or after the previous step. Steps after a missing one are null.
    """
    step_events = select_session_events(
        events, steps, step_no=array_position(lit(list(steps)), col("event_name"))
    )
    timeline = Timeline.of(step_events.distinct(), SESSION_KEYS, ["at", "step_no"])
    for prev_step, step in pairwise(steps):
        # Keep only the previous step's first event, and the current step's events that come after it.
        is_after_prev = col("earlier_events") > 0
        is_eligible = (
            when(has_event_name(prev_step), ~is_after_prev)
            .when(has_event_name(step), is_after_prev)
            .otherwise(True)
        )
        timeline = timeline.add(
            earlier_events=count_before(has_event_name(prev_step))
        ).where(is_eligible)
    return timeline.rows.groupBy(*SESSION_KEYS).agg(
        *[F.min(when(has_event_name(step), col("at"))).alias(step) for step in steps]
    )


def ordered_funnel(
    events: DataFrame, steps: tuple[str, ...] = CHECKOUT_STEPS
) -> DataFrame:
    """Return one row per ordered funnel step with its visits, drop-offs and median time since the previous step."""
    durations = [
        seconds_between(prev_step, step)
        for prev_step, step in pairwise([steps[0], *steps])
    ]
    step_durations = funnel_step_times(events, steps).select(
        posexplode(array(*durations)).alias("position", "value")
    )
    medians = percentiles(
        value_counts(step_durations.where("value IS NOT NULL"), ["position"]),
        ["position"],
        [50],
    )

    def step_metric(position: int, column: str) -> Column:
        return F.max(when(col("position") == position, col(column)))

    def visit_count(position: int) -> Column:
        return coalesce(step_metric(position, "size"), lit(0))

    step_structs = [
        struct(
            lit(position + 1).alias("step_no"),
            lit(step).alias("step_name"),
            visit_count(position).alias("visits"),
            when(
                lit(position > 0), visit_count(position - 1) - visit_count(position)
            ).alias("dropped"),
            when(lit(position > 0), step_metric(position, "p50")).alias(
                "median_seconds"
            ),
        )
        for position, step in enumerate(steps)
    ]
    return medians.agg(array(*step_structs).alias("steps")).select(inline("steps"))


def abandoned_carts(events: DataFrame, recovery_days: int = 7) -> DataFrame:
    """Return sessions that added to cart without purchasing, and the visitor's next purchase within `recovery_days`."""
    stages = lit(list(SHOPPING_STAGES))
    carts = (
        aggregate_sessions(
            events,
            cart_adds=count_if(has_event_name("add_to_cart")),
            furthest=F.max(array_position(stages, col("event_name")).cast("int")),
        )
        .select(
            *SESSION_KEYS,
            col("last_at").alias("at"),
            "cart_adds",
            get(stages, col("furthest") - 1).alias("step"),
        )
        .where("cart_adds > 0 AND step != 'purchase'")
    )
    purchases = (
        events.where(has_event_name("purchase") & col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", col("event_timestamp").alias("at"))
        .distinct()
    )
    # Purchases get a null session id, which sorts first, so a purchase exactly at session end is not a recovery.
    is_purchase = col("ga_session_id").isNull()
    carts_and_purchases = carts.unionByName(purchases, allowMissingColumns=True)
    timeline = Timeline.of(
        carts_and_purchases, ["user_pseudo_id"], ["at", "ga_session_id"]
    )
    in_recovery_window = try_subtract("bought_at", "at") <= recovery_days * DAY
    return (
        timeline.add(bought_at=following(when(is_purchase, col("at"))))
        .rows.where(~is_purchase)
        .select(
            *SESSION_KEYS,
            from_micros(col("at")).alias("ended_at"),
            "cart_adds",
            col("step").alias("furthest_step"),
            when(in_recovery_window, from_micros(col("bought_at"))).alias(
                "recovered_at"
            ),
        )
    )


def transaction_revenue(events: DataFrame) -> DataFrame:
    """Compute daily revenue by currency, deduplicating orders resent by page reloads.

    Purchases without a transaction id are deduplicated by visitor and event timestamp.
    """
    purchases = events.where(has_event_name("purchase")).select(
        non_empty(string_param("transaction_id")).alias("transaction_id"),
        string_param("currency").alias("currency"),
        event_date().alias("order_date"),
        "user_pseudo_id",
        "event_timestamp",
        "ecommerce.*",
    )
    has_no_id = col("transaction_id").isNull()
    fallback_key = [
        when(has_no_id, col(name)) for name in ("user_pseudo_id", "event_timestamp")
    ]
    orders = purchases.groupBy("transaction_id", *fallback_key).agg(
        F.min("order_date").alias("order_date"),
        F.min("currency").alias("currency"),
        F.max("purchase_revenue").alias("revenue"),
        F.max("purchase_revenue_in_usd").alias("revenue_usd"),
        count("*").alias("event_count"),
    )
    return orders.groupBy("order_date", "currency").agg(
        count("*").alias("orders"),
        F.sum(col("event_count") - 1).alias("repeat_events"),
        sum_or_zero("revenue").alias("revenue"),
        sum_or_zero("revenue_usd").alias("revenue_usd"),
        avg("revenue_usd").alias("avg_order_usd"),
    )


def query_ordered_checkout_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the checkout funnel, requiring steps to occur in order."""
    return ordered_funnel(read_events(spark, sf_dir))


def query_abandoned_carts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return abandoned carts and whether the visitor purchased within a week."""
    return abandoned_carts(read_events(spark, sf_dir))


def query_transaction_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily revenue by currency from deduplicated orders."""
    return transaction_revenue(read_events(spark, sf_dir))
