"""Server response time (time to first byte) reports.

Both reports read only the parameter's `double_value` field. Whole-millisecond values arrive in `int_value`, so
they are excluded from the histogram and appear in the null check. Together, the two reports cover every event.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr

from clickloom.events import has_event_name
from clickloom.functions.params import double_param
from clickloom.functions.values import finite_or_null
from clickloom.sources.inputs import read_events


def ttfb_distribution(events: DataFrame, bucket_ms: int = 100) -> DataFrame:
    """Return a histogram of response times in ascending order. Bucket indexes are truncated toward zero."""
    ratios = events.where(has_event_name("TTFB")).select(
        (finite_or_null(double_param("metric_value")) / bucket_ms).alias("ratio")
    )
    # Truncate by subtracting the remainder, because casting large doubles to bigint would overflow.
    return (
        ratios.groupBy(expr("ratio - ratio % 1").alias("bucket"))
        .count()
        .where("bucket IS NOT NULL")
        .select(
            (col("bucket") * bucket_ms).alias("ttfb_from_ms"),
            ((col("bucket") + 1) * bucket_ms).alias("ttfb_to_ms"),
            col("count").alias("page_views"),
        )
        .orderBy("ttfb_from_ms")
    )


def ttfb_null_check(events: DataFrame) -> DataFrame:
    """Count TTFB events with a null `double_value` by browser and device, most frequent first."""
    return (
        events.where(has_event_name("TTFB") & double_param("metric_value").isNull())
        .groupBy("device.browser", "device.category", "device.operating_system_version")
        .agg(count("*").alias("page_views"))
        .orderBy(desc("page_views"), "browser", "category", "operating_system_version")
    )


def query_ttfb_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of server response times in 100 ms buckets."""
    return ttfb_distribution(read_events(spark, sf_dir))


def query_ttfb_null_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the browsers and devices that send TTFB events with a null `double_value`."""
    return ttfb_null_check(read_events(spark, sf_dir))
