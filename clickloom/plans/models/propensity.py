"""Predict purchase propensity from the features available at session start."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from clickloom.events import SESSION_KEYS, has_event_name
from clickloom.functions.aggregates import min_value_at_min_rank
from clickloom.functions.params import string_param, text_param, user_property
from clickloom.plans.models.features import hash_features
from clickloom.plans.sessions.rollup import aggregate_sessions
from clickloom.scratch import materialize
from clickloom.sources.inputs import read_events

NUM_FEATURES = 4_096
# Precision of the Gaussian prior on each coefficient; shrinks rare feature values towards the average.
PRIOR_PRECISION = 4.0


def _session_start_features() -> dict[str, Column]:
    return {
        "device_category": col("device.category"),
        "country": col("geo.country"),
        "medium": string_param("medium"),
        "page_type": text_param("page_type"),
        "connection": string_param("effective_connection_type"),
        "customer_group": user_property("customer_group_name"),
        "is_first_visit": when(has_event_name("first_visit"), True),
        "is_signed_in": when(col("user_id") != "", True),
        "has_spent": when(col("user_ltv.revenue") > 0, True),
    }


def purchase_propensity(events: DataFrame, score_from: date) -> DataFrame:
    """Score each session on or after `score_from` with a logistic regression trained on earlier sessions.

    Features come only from the events at a session's earliest timestamp.
    """

    def get_initial_value(column: str) -> Column:
        return min_value_at_min_rank(col(column), rank=col("at"))

    features = _session_start_features()
    feature_aggs = {
        name: (get_initial_value, value) for name, value in features.items()
    }
    sessions = materialize(
        aggregate_sessions(
            events, purchased=F.max(has_event_name("purchase")), **feature_aggs
        )
    )
    is_training = (col("session_date") < score_from).eqNullSafe(True)
    scoring_df = sessions.where(~is_training)

    # Collapse sessions with identical features and label into one weighted row to keep solver iterations cheap.
    label = col("purchased").cast("double").alias("label")
    training_df = materialize(
        sessions.where(is_training).groupBy(*features, label).count()
    )
    num_samples, num_positives = training_df.agg(
        F.sum("count"), F.sum(col("label") * col("count"))
    ).first()
    if not num_positives or num_positives == num_samples:
        return scoring_df.select(
            *SESSION_KEYS,
            "purchased",
            lit(1.0 if num_positives else 0.0).alias("score"),
        )

    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / num_samples,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(hash_features(training_df, features, NUM_FEATURES))
    # Partial sums merge in nondeterministic order, so round off floating-point noise to keep reruns stable.
    score = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(hash_features(scoring_df, features, NUM_FEATURES)).select(
        *SESSION_KEYS, "purchased", score.alias("score")
    )


def query_purchase_propensity(
    spark: SparkSession, sf_dir: str, score_from: date = date(2024, 3, 18)
) -> DataFrame:
    """Predict purchase propensity for recent sessions with a model trained on earlier ones."""
    return purchase_propensity(read_events(spark, sf_dir), score_from)
