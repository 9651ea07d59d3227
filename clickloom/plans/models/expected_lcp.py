"""Predict Largest Contentful Paint (LCP) from page load context, as a baseline for detecting slow loads."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, ln

from clickloom.functions.params import string_param, text_param
from clickloom.plans.models.features import hash_features
from clickloom.plans.vitals.readings import metric_readings
from clickloom.plans.vitals.reports import GOOD_THRESHOLDS
from clickloom.scratch import materialize
from clickloom.sources.inputs import read_events

NUM_FEATURES = 1_024
# Regularisation roughly halves the coefficient of a feature value that has only this many readings.
PRIOR_READINGS = 2.0


def predict_expected_lcp(events: DataFrame, score_from: date) -> DataFrame:
    """Predict `expected_ms` for each positive LCP reading on or after `score_from`, training on earlier readings.

    Page type, device, connection and country have multiplicative effects, so the model is a ridge regression on
    log LCP, which also dampens outliers. Without training data, the prediction is the "good" LCP threshold.
    """
    features = {
        "page_type": text_param("page_type"),
        "device_category": col("device.category"),
        "connection": string_param("effective_connection_type"),
        "country": col("geo.country"),
    }
    feature_aggs = {name: (F.min, value) for name, value in features.items()}
    readings = materialize(
        metric_readings(events, ["LCP"], **feature_aggs).where("value > 0")
    )
    is_training = (col("event_date") < score_from).eqNullSafe(True)
    scoring_df = readings.where(~is_training)

    # Least squares on group means, weighted by count, gives the same fit as on the individual readings.
    feature_groups = readings.where(is_training).groupBy(*features)
    training_df = materialize(
        feature_groups.agg(avg(ln("value")).alias("label"), count("*").alias("count"))
    )
    num_samples, min_label, max_label = training_df.agg(
        F.sum("count"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        expected_ms = (
            exp(lit(min_label)) if num_samples else lit(float(GOOD_THRESHOLDS["LCP"]))
        )
    else:
        regression = LinearRegression(
            weightCol="count",
            regParam=PRIOR_READINGS / num_samples,
            standardization=False,
            solver="normal",
        )
        model = regression.fit(hash_features(training_df, features, NUM_FEATURES))
        scoring_df = model.transform(hash_features(scoring_df, features, NUM_FEATURES))
        expected_ms = exp("prediction")
    return scoring_df.select(
        "ga_session_id",
        "metric_id",
        col("value").alias("lcp_ms"),
        expected_ms.alias("expected_ms"),
    )


def query_expected_lcp_model(
    spark: SparkSession, sf_dir: str, score_from: date = date(2024, 3, 25)
) -> DataFrame:
    """Predict LCP for recent readings with a model trained on earlier ones."""
    return predict_expected_lcp(read_events(spark, sf_dir), score_from)
