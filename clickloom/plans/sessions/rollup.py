"""Roll events up into sessions.

A session consists of a visit's `SESSION_EVENTS` and must include a page view. Every column supports partial
(map-side) aggregation, so the rollup takes one scan and one shuffle regardless of session size. Reports
compute only the columns they select: Catalyst prunes the unused aggregates and their lookups.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, current_timestamp, lit, when

from clickloom.events import (
    SESSION_EVENTS,
    SHOPPING_STAGES,
    SESSION_KEYS,
    has_event_name,
)
from clickloom.functions.aggregates import AggregateSpec, earliest, aggregate_by_keys
from clickloom.functions.params import (
    int_param,
    is_engaged,
    string_param,
    text_param,
    user_property,
)
from clickloom.functions.times import (
    PACIFIC,
    as_utc,
    date_in_zone,
    event_date,
    from_micros,
)
from clickloom.operators.joins import size_aware_join, estimate_hash_table_bytes

# Campaign tracking parameters that a tagged link passes to its landing page.
CAMPAIGN_TAGS = ("campaign", "source", "medium", "term", "gclid")


def stage_count_column(stage: str) -> str:
    """Return the name of the session column that holds a shopping stage's event count."""
    return f"session_{stage}_count"


def reached_stage(stage: str) -> Column:
    """Return whether the session has at least one event for the shopping stage."""
    return col(stage_count_column(stage)) > 0


def unique_session_id(visitor_id: Column, session_id: Column) -> Column:
    """Concatenate the visitor and session ids; the result is null if either is null."""
    return concat(visitor_id, lit("."), session_id.cast("string"))


def _session_facts() -> dict[str, AggregateSpec]:
    return {
        "user_id": (earliest, col("user_id")),
        "session_first_visit": F.max(has_event_name("first_visit").cast("long")),
        **{
            stage_count_column(stage): count_if(has_event_name(stage))
            for stage in SHOPPING_STAGES
        },
        "session_purchase_revenue": (F.sum, col("ecommerce.purchase_revenue")),
        "session_purchase_currency": (
            earliest,
            when(has_event_name("purchase"), string_param("currency")),
        ),
        "session_purchase_revenue_in_usd": (
            F.sum,
            col("ecommerce.purchase_revenue_in_usd"),
        ),
        "session_device_category": (earliest, col("device.category")),
        "session_device_browser": (earliest, col("device.web_info.browser")),
        "session_device_operating_system": (earliest, col("device.operating_system")),
        "session_country": (earliest, col("geo.country")),
        "session_landing_page": (
            earliest,
            when(has_event_name("session_start"), string_param("page_location")),
        ),
        "session_landing_page_type": (
            earliest,
            when(has_event_name("page_view"), text_param("page_type")),
        ),
        "session_referrer": (
            earliest,
            when(has_event_name("session_start"), string_param("page_referrer")),
        ),
        **{f"session_{key}": (earliest, string_param(key)) for key in CAMPAIGN_TAGS},
        "session_engaged": (F.max, is_engaged()),
        "customer_group_name": (earliest, user_property("customer_group_name")),
        "user_ltv_revenue": (F.max, col("user_ltv.revenue")),
        "user_ltv_currency": (F.max, col("user_ltv.currency")),
        "user_campaign": (earliest, col("traffic_source.name")),
        "user_medium": (earliest, col("traffic_source.medium")),
        "user_source": (earliest, col("traffic_source.source")),
    }


def aggregate_sessions(
    events: DataFrame, only: DataFrame | None = None, **aggregates: AggregateSpec
) -> DataFrame:
    """Return one row per session: its keys, `session_date`, `first_at` and `last_at` in microseconds, and `aggregates`.

    Aggregates may reference an event's `event_name` and its timestamp `at`. `only` is an optional DataFrame of
    distinct session keys; events of other sessions are filtered out before aggregation.
    """

    def filter_by_session_keys(df: DataFrame) -> DataFrame:
        return size_aware_join(
            df,
            only,
            estimate_hash_table_bytes(only, "user_pseudo_id"),
            SESSION_KEYS,
            "left_semi",
        )

    # Filtering on the session id before aggregating would evaluate its lookup twice per event.
    is_session = F.max(has_event_name("page_view") & col("ga_session_id").isNotNull())
    visits = aggregate_by_keys(
        events.where(
            has_event_name(*SESSION_EVENTS) & col("user_pseudo_id").isNotNull()
        ),
        keys={
            "ga_session_id": int_param("ga_session_id"),
            "user_pseudo_id": col("user_pseudo_id"),
        },
        inputs={"event_name": col("event_name"), "at": col("event_timestamp")},
        choose=None if only is None else filter_by_session_keys,
        is_session=is_session,
        session_date=(F.min, event_date()),
        first_at=F.min("at"),
        last_at=F.max("at"),
        **aggregates,
    )
    return visits.where("is_session").select(
        *SESSION_KEYS, "session_date", "first_at", "last_at", *aggregates
    )


def user_sessions(
    events: DataFrame, run_time: datetime | None = None, only: DataFrame | None = None
) -> DataFrame:
    """Compute the rows of the sessions table: funnel counts, revenue, landing page, device and attribution.

    Events are not deduplicated. If a session has conflicting values for a dimension, the earliest non-null one
    is used, so the result is deterministic. `last_updated` is `run_time`, which defaults to the current time.
    `only` optionally restricts the computation to a DataFrame of distinct session keys.
    """
    aggregates = _session_facts()
    session_start = from_micros(col("first_at"))
    return aggregate_sessions(events, only, **aggregates).select(
        unique_session_id(col("user_pseudo_id"), col("ga_session_id")).alias(
            "unique_session_id"
        ),
        *SESSION_KEYS,
        date_in_zone(session_start, PACIFIC).alias("session_date_pt"),
        (lit(as_utc(run_time)) if run_time else current_timestamp()).alias(
            "last_updated"
        ),
        "session_date",
        session_start.alias("session_start_timestamp"),
        from_micros(col("last_at")).alias("session_end_timestamp"),
        *aggregates,
    )
