"""Predict a visitor's most likely next pages so that they can be prefetched."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, posexplode, row_number

from clickloom.functions.times import event_date
from clickloom.plans.pages.navigation import build_link_graph
from clickloom.scratch import materialize
from clickloom.sources.inputs import read_events


def predict_next_pages(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each path's `top_n` most frequent next pages, padded with the site's most popular pages if needed."""
    edges = materialize(build_link_graph(events))
    inbound_views = edges.groupBy("target").agg(F.sum("weight").alias("views"))
    # Take one extra, because a page is never its own successor.
    popular_pages = inbound_views.orderBy(desc("views"), "target").limit(top_n + 1)
    fallback_paths = lit([row.target for row in popular_pages.collect()]).cast(
        "array<string>"
    )
    fallback_edges = (
        edges.select("source")
        .distinct()
        .select("source", posexplode(fallback_paths).alias("place", "target"))
    )
    # Fallback edges get weights of 0 or less, so they rank below every observed successor.
    candidates = (
        edges.unionByName(
            fallback_edges.selectExpr("source", "target", "-place AS weight").where(
                "source != target"
            )
        )
        .groupBy("source", "target")
        .agg(F.max("weight").alias("weight"))
    )
    # Spark also applies the rank limit before the shuffle, so each task sends at most `top_n` rows per path.
    rank_window = Window.partitionBy("source").orderBy(desc("weight"), "target")
    return (
        candidates.withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top_n)
        .selectExpr("source AS from_path", "rank_no", "target AS next_path")
    )


def query_next_page_prediction(
    spark: SparkSession, sf_dir: str, train_before: date = date(2024, 3, 18)
) -> DataFrame:
    """Predict the top three next pages for each path from transitions before `train_before`."""
    return predict_next_pages(
        read_events(spark, sf_dir).where(event_date() < train_before)
    )
