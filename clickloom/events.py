"""Event names in the export and the base projection used by most jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from clickloom.functions.params import int_param
from clickloom.functions.values import sql_literal

# Event names are matched exactly. Shopping stages are listed in funnel order.
SHOPPING_STAGES = (
    "page_view",
    "view_item_list",
    "view_item",
    "select_item",
    "add_to_cart",
    "view_cart",
    "begin_checkout",
    "add_customer_info",
    "add_shipping_info",
    "add_billing_info",
    "purchase",
)
SESSION_EVENTS = ("session_start", "first_visit", *SHOPPING_STAGES)
VITALS = ("LCP", "FID", "CLS", "TTFB", "FCP", "INP")

# A session ID is the session's start time in seconds, so it is unique only in combination with the browser ID.
SESSION_KEYS = ["user_pseudo_id", "ga_session_id"]


def has_event_name(*names: str) -> Column:
    """Return whether the event name is one of `names`."""
    return expr(f"event_name IN ({', '.join(map(sql_literal, names))})")


def select_session_events(
    events_df: DataFrame, event_names: Sequence[str], **columns: Column
) -> DataFrame:
    """Select and flatten events that match `event_names` and belong to a session.

    Each row has both session keys, `event_name`, the timestamp `at` in epoch microseconds, and `columns`.
    Dropping the nested arrays here keeps them out of downstream sorts and shuffles.
    """
    return (
        events_df.where(
            has_event_name(*event_names) & col("user_pseudo_id").isNotNull()
        )
        .select(
            "user_pseudo_id",
            int_param("ga_session_id").alias("ga_session_id"),
            "event_name",
            col("event_timestamp").alias("at"),
            *[column.alias(name) for name, column in columns.items()],
        )
        .where("ga_session_id IS NOT NULL")
    )
