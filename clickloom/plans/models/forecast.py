"""Forecast next week's page views as a baseline for detecting broken tracking."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    get,
    lit,
    posexplode,
    when,
)

from clickloom.events import has_event_name
from clickloom.functions.times import event_date
from clickloom.scratch import materialize
from clickloom.sources.inputs import is_intraday, read_events

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 14
# L2 penalty that shrinks the trend towards zero when there is little history.
TREND_PENALTY = 2.0


def forecast_traffic(events: DataFrame, first_day: date) -> DataFrame:
    """Return actual and forecast page views per device category for the week starting on `first_day`.

    The model is trained on earlier days. Small categories are too noisy to fit separately, so the site total is
    forecast from its trend and weekly seasonality, then allocated by each category's recency-weighted share.
    """
    day_offset = datediff(event_date(), lit(first_day))
    daily_views = materialize(
        events.where(has_event_name("page_view") & ~is_intraday())
        .groupBy(
            col("device.category").alias("device_category"), day_offset.alias("day")
        )
        .agg(count("*").alias("views"))
    )
    # Safe to collect: one row per calendar day.
    history = dict(daily_views.where("day < 0").groupBy("day").sum("views").collect())
    recency_weight = F.pow(0.5, (max(history, default=0) - col("day")) / HALF_LIFE_DAYS)
    recent_views = F.sum(when(col("day") < 0, col("views") * recency_weight))
    actuals = [
        F.sum(when(col("day") == day, col("views")).otherwise(0))
        for day in range(DAYS_PER_WEEK)
    ]
    return (
        daily_views.groupBy("device_category")
        .agg(recent_views.alias("recent_views"), array(*actuals).alias("actuals"))
        .where("recent_views IS NOT NULL")
        .withColumn(
            "share", col("recent_views") / daily_views.agg(recent_views).scalar()
        )
        .select(
            "device_category",
            "share",
            posexplode("actuals").alias("day", "actual_views"),
        )
        .select(
            "device_category",
            date_add(lit(first_day), "day").alias("forecast_date"),
            "actual_views",
            (col("share") * get(lit(_forecast_site_views(history)), "day")).alias(
                "forecast_views"
            ),
        )
    )


def _forecast_site_views(history: dict[int, int]) -> list[float]:
    """Forecast views for day offsets 0 to 6 with a recency-weighted log-linear regression on earlier days.

    Days with no views are treated as outages and excluded from the fit.
    """
    if not history:
        return [0.0] * DAYS_PER_WEEK
    days = np.array(sorted(history))

    def build_design_matrix(day_offsets: np.ndarray) -> np.ndarray:
        # Extrapolate the trend at most one week past the last observed day.
        weeks = np.minimum(day_offsets - days[-1], DAYS_PER_WEEK) / DAYS_PER_WEEK
        return np.column_stack(
            [
                np.ones(len(day_offsets)),
                weeks,
                np.eye(DAYS_PER_WEEK)[day_offsets % DAYS_PER_WEEK],
            ]
        )

    weighted_xt = build_design_matrix(days).T * 0.5 ** (
        (days[-1] - days) / HALF_LIFE_DAYS
    )
    penalties = np.diag([0.0, TREND_PENALTY, *[0.1] * DAYS_PER_WEEK])
    coefficients = np.linalg.solve(
        weighted_xt @ build_design_matrix(days) + penalties,
        weighted_xt @ np.log([history[day] for day in days]),
    )
    return np.exp(build_design_matrix(np.arange(DAYS_PER_WEEK)) @ coefficients).tolist()


def query_traffic_forecast(
    spark: SparkSession, sf_dir: str, first_day: date = date(2024, 3, 25)
) -> DataFrame:
    """Return one week of forecast and actual page views per device category."""
    return forecast_traffic(read_events(spark, sf_dir), first_day)
