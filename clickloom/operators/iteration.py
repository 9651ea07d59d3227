"""Helpers for iterative algorithms that run the same joins many times."""

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, when

from clickloom.operators.joins import HotKeys
from clickloom.session import shuffle_partitions

MIN_ROWS_PER_PARTITION = 25_000
HUB_SPLITS = 1_024


def create_iteration_session(
    spark: SparkSession, row_count: int | None = None
) -> SparkSession:
    """Create an isolated session for one iterative algorithm, copying the settings of `spark`.

    Adaptive query execution (AQE) is disabled. It would replan every stage, and its changing partition counts would
    force a pre-partitioned table to be shuffled again in every iteration.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    if row_count is not None:
        tune_shuffle_partitions(session, spark, row_count)
    return session


def tune_shuffle_partitions(
    loop: SparkSession, spark: SparkSession, row_count: int
) -> None:
    """Set the `loop` session's shuffle partition count to suit `row_count` rows, capped at that of `spark`."""
    num_partitions = min(
        shuffle_partitions(spark), math.ceil(max(row_count, 1) / MIN_ROWS_PER_PARTITION)
    )
    loop.conf.set("spark.sql.shuffle.partitions", num_partitions)


def moved(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame's logical plan to another session in the same application."""
    view_name = f"moved_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@dataclass(frozen=True)
class Hubs:
    """Joins edges to `source` node attributes, salting each hub's edges and replicating its attributes per salt."""

    source: str
    target: str
    hot: HotKeys

    @classmethod
    def find(
        cls, edges: DataFrame, source: str, target: str, edge_count: int
    ) -> "Hubs":
        return cls(source, target, HotKeys.find(edges, [source], edge_count))

    def partitioned(self, edges: DataFrame) -> DataFrame:
        """Salt and repartition the edges for `join`. Once cached, they are not shuffled again."""
        if not self.hot:
            return edges.repartition(self.source)
        salt = when(
            self.hot.contain([self.source]), pmod(F.hash(self.target), lit(HUB_SPLITS))
        ).otherwise(0)
        return edges.withColumn("split", salt).repartition(self.source, "split")

    def join(
        self, edges: DataFrame, node_attrs: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the `partitioned` edges to `node_attrs`, which has one row per source node."""
        if self.hot:
            max_salt = when(self.hot.contain([self.source]), HUB_SPLITS - 1).otherwise(
                0
            )
            node_attrs = node_attrs.withColumn(
                "split", explode(sequence(lit(0), max_salt))
            )
        return edges.join(
            node_attrs.hint("shuffle_hash"),
            [self.source, "split"] if self.hot else self.source,
            how,
        )
