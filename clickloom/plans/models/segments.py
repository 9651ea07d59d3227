"""Cluster visitors into behavioural segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
    sqrt,
)

from clickloom.events import has_event_name
from clickloom.functions.params import int_param
from clickloom.scratch import materialize
from clickloom.sources.inputs import read_events

COUNTED_EVENTS = {
    "page_views": "page_view",
    "cart_adds": "add_to_cart",
    "purchases": "purchase",
}
MEASURES = ["visits", "active_days", *COUNTED_EVENTS]


def visitor_activity(events: DataFrame) -> DataFrame:
    """Aggregate the activity `MEASURES` for each visitor."""
    session_day_counts = (
        events.where("user_pseudo_id IS NOT NULL")
        .groupBy(
            "user_pseudo_id",
            int_param("ga_session_id").alias("ga_session_id"),
            "event_date",
        )
        .agg(
            *[
                count_if(has_event_name(name)).alias(measure)
                for measure, name in COUNTED_EVENTS.items()
            ]
        )
    )
    return session_day_counts.groupBy("user_pseudo_id").agg(
        count_distinct("ga_session_id").alias("visits"),
        count_distinct("event_date").alias("active_days"),
        *[F.sum(measure).alias(measure) for measure in COUNTED_EVENTS],
    )


def segment_visitors(
    events: DataFrame, num_segments: int = 5, restarts: int = 2
) -> DataFrame:
    """Return each visitor's measures, k-means `segment`, and `distance` to the segment's centroid.

    Measures are transformed with ln(1 + x) so that a few highly active visitors do not dominate the clusters.
    """
    log_measures = [log1p(measure) for measure in MEASURES]
    feature_vector = array_to_vector(array(*log_measures))
    visitors = materialize(visitor_activity(events))
    # Most visitors share a feature vector with many others, so fit on distinct vectors weighted by count.
    training_df = materialize(
        visitors.groupBy(*MEASURES).count().orderBy(*MEASURES)
    ).withColumn("features", feature_vector)
    if training_df.count() < 2:
        return visitors.withColumns({"segment": lit(0), "distance": lit(0.0)})

    kmeans = KMeans(k=num_segments, weightCol="count", predictionCol="segment")
    models = [kmeans.setSeed(seed).fit(training_df) for seed in range(restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    # Small enough to broadcast: one row per segment.
    centroids = (
        best_model.transform(training_df)
        .groupBy("segment")
        .agg(
            array(
                *[
                    F.sum(value * col("count")) / F.sum("count")
                    for value in log_measures
                ]
            ).alias("mean")
        )
    )
    distance = sqrt(
        sum((value - col("mean")[axis]) ** 2 for axis, value in enumerate(log_measures))
    )
    return (
        best_model.transform(visitors.withColumn("features", feature_vector))
        .join(broadcast(centroids), "segment")
        .select("user_pseudo_id", *MEASURES, "segment", distance.alias("distance"))
    )


def query_visitor_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster visitors into five behavioural segments."""
    return segment_visitors(read_events(spark, sf_dir))
