"""Weighted PageRank by power iteration.

Edges are partitioned by source once, so each iteration shuffles only the scores, keyed by numeric node ID.
A hub's edges are salted across many partitions, and its score is replicated to each of them.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from clickloom.operators.iteration import Hubs, create_iteration_session, moved
from clickloom.operators.joins import HotKeys, skew_join
from clickloom.scratch import cached, materialize

STEPS_PER_CHECKPOINT = 5


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return (`node`, `score`, `in_weight`, `out_weight`) for each node in `edges` (`source`, `target`, `weight`).

    With probability `damping`, the random walk follows an edge chosen in proportion to its weight; otherwise it
    teleports to a random node. It always teleports from a dangling node. Scores sum to 1. The algorithm converges
    when no score's relative change in an iteration exceeds `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("the walk settles only for a damping from 0 to below 1")
    spark = edges.sparkSession
    edges = materialize(edges)
    edge_count = edges.count()
    edges = moved(edges, create_iteration_session(spark, edge_count))
    nodes = materialize(_build_nodes(edges))
    transitions = materialize(_build_transitions(edges, nodes, edge_count))
    hubs = Hubs.find(transitions, "id", "to_id", edge_count)
    scores = nodes.selectExpr(
        "id", "1D AS score", "0D AS before", "out_weight = 0 AS dead_end"
    )
    stats = _compute_score_stats(scores)
    with cached(hubs.partitioned(transitions)) as transitions:
        while stats.nodes and stats.change > tolerance:
            # Rescale scores so that the teleport term is 1 per node, and hold it fixed until the next
            # checkpoint. This only scales the fixed point, and it lets several iterations run as one job.
            teleport_score = (stats.score - damping * stats.linked_score) / stats.nodes
            scores = scores.withColumn("score", col("score") / teleport_score)
            for _ in range(STEPS_PER_CHECKPOINT):
                scores = _update_scores(hubs.join(transitions, scores), damping)
            scores = materialize(scores)
            stats = _compute_score_stats(scores)
    normalized = col("score") / lit(stats.score)
    return moved(
        nodes.join(scores, "id").select(
            "node", normalized.alias("score"), "in_weight", "out_weight"
        ),
        spark,
    )


def _build_nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, incoming, outgoing)"
    )
    return (
        endpoints.groupBy("node")
        .agg(
            F.sum("incoming").alias("in_weight"), F.sum("outgoing").alias("out_weight")
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, edge_count: int
) -> DataFrame:
    """Return each edge's transition probability, plus a zero-probability self-loop that carries each node's state."""
    endpoint_columns = {"source": ["id", "out_weight"], "target": ["id AS to_id"]}
    indexed = edges
    for endpoint, columns in endpoint_columns.items():
        hot_keys = HotKeys.find(edges, [endpoint], edge_count)
        indexed = skew_join(
            indexed,
            nodes.selectExpr(f"node AS {endpoint}", *columns),
            [endpoint],
            hot=hot_keys,
        )
    transitions = indexed.selectExpr(
        "id", "to_id", "weight / out_weight AS chance", "NULL AS own_dead_end"
    )
    return transitions.union(nodes.selectExpr("id", "id", "0D", "out_weight = 0"))


def _update_scores(scored_edges: DataFrame, damping: float) -> DataFrame:
    return scored_edges.groupBy(expr("to_id AS id")).agg(
        expr(f"1 + {damping}D * sum(chance * score) AS score"),
        expr("max(score) FILTER (WHERE own_dead_end IS NOT NULL) AS before"),
        expr("max(own_dead_end) AS dead_end"),
    )


def _compute_score_stats(scores: DataFrame) -> Row:
    return scores.selectExpr(
        "count(*) AS nodes",
        "sum(score) AS score",
        "sum(score) FILTER (WHERE NOT dead_end) AS linked_score",
        "max(abs(score - before) / score) AS change",
    ).first()
