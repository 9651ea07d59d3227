"""Breadth-first search that advances several levels per job.

Edges stay partitioned by source within a job. Edges to visited nodes are pruned between jobs, so the long tail of
a search scans only the small unexplored part of the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from clickloom.operators.iteration import (
    Hubs,
    tune_shuffle_partitions,
    create_iteration_session,
    moved,
)
from clickloom.operators.joins import HotKeys, skew_join, union_all
from clickloom.scratch import cached, materialize

LEVELS_PER_CHECKPOINT = 6
_MAX_UNION_PARTS = 16


def compute_shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return (`node`, `depth`, `via`) for nodes reachable from `start_nodes` (`node`) by `edges` (`source`, `target`).

    `depth` is the minimum hop count from any start node, and `via` is the smallest predecessor at the previous depth.
    `edges` is read more than once, so it should be materialized.
    """
    spark = edges.sparkSession
    edge_count = edges.count()
    session = create_iteration_session(spark, edge_count)
    edges = moved(edges.select(col("source").alias("node"), "target"), session)
    hubs = Hubs.find(edges, "node", "target", edge_count)
    hot_targets = HotKeys.find(edges, ["target"], edge_count)
    visited = materialize(
        moved(start_nodes, session)
        .distinct()
        .selectExpr("node", "0 AS depth", "string(NULL) AS via")
    )
    results, frontier, depth = [visited], visited, 0
    while not frontier.isEmpty():
        edges = materialize(
            skew_join(
                edges,
                visited.selectExpr("node AS target"),
                ["target"],
                "left_anti",
                hot_targets,
            )
        )
        tune_shuffle_partitions(session, spark, edges.count())
        with cached(hubs.partitioned(edges)) as unexplored_edges:
            for _ in range(LEVELS_PER_CHECKPOINT):
                frontier = _expand_frontier(
                    hubs.join(unexplored_edges, frontier, "right")
                )
            visited = materialize(frontier.where(col("depth") > depth))
        depth += LEVELS_PER_CHECKPOINT
        frontier = visited.where(col("depth") == depth)
        results.append(visited)
        if len(results) > _MAX_UNION_PARTS:
            results = [materialize(moved(union_all(results), spark).hint("rebalance"))]
    return moved(union_all(results), spark)


def _expand_frontier(frontier_edges: DataFrame) -> DataFrame:
    paths = frontier_edges.selectExpr(
        "stack(2, node, depth, via, target, depth + 1, node) AS (node, depth, via)"
    )
    shortest = (
        paths.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min(struct("depth", "via")).alias("way"))
    )
    return shortest.select("node", "way.*")
