"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each node is
labelled with the lowest-hashing node among itself and its neighbours, and nodes with the same label are merged.
Each iteration removes a constant fraction of the nodes, so even a long chain converges in O(log n) iterations,
each cheaper than the last.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from clickloom.operators.iteration import (
    tune_shuffle_partitions,
    create_iteration_session,
    moved,
)
from clickloom.operators.joins import HotKeys, skew_join
from clickloom.scratch import materialize, spooled


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node of the undirected `edges` (`node`, `neighbour`), ignoring self-loops.

    Each component is labelled with an arbitrary one of its nodes.
    """
    spark = edges.sparkSession
    iteration_session = create_iteration_session(spark)
    with ExitStack() as stack:
        # Write temporary tables, because checkpoints retain size estimates that multiply with every self-join.
        def write_temp_table(df: DataFrame) -> DataFrame:
            return stack.enter_context(spooled(df, iteration_session))

        edges = write_temp_table(_symmetrize_edges(edges))
        iterations = []
        while edge_count := edges.count():
            tune_shuffle_partitions(iteration_session, spark, edge_count)
            labels = write_temp_table(_choose_node_labels(edges, seed=len(iterations)))
            edges = write_temp_table(
                _merge_nodes(edges, labels, HotKeys.find(edges, ["node"], edge_count))
            )
            iterations.append((labels, edge_count))

        components = edges.limit(0).select("node", col("neighbour").alias("component"))
        for labels, edge_count in reversed(iterations):
            tune_shuffle_partitions(iteration_session, spark, edge_count)
            components_by_label = components.withColumnRenamed("node", "name")
            joined_df = skew_join(
                labels,
                components_by_label,
                ["name"],
                "left",
                HotKeys.find(labels, ["name"], edge_count),
            )
            components = materialize(
                joined_df.select(
                    "node", coalesce("component", "name").alias("component")
                )
            )
    return moved(components, spark)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    non_loop_edges = edges.where(col("node") != col("neighbour"))
    return non_loop_edges.select(
        inline(array(struct("node", "neighbour"), reversed_edge))
    ).distinct()


def _choose_node_labels(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("name")
        )

    min_neighbour = F.min(build_sort_key("neighbour"))
    # On odd iterations a node always takes a neighbour as its label. This merges all leaves of a hub at once, where
    # hashing would only halve them. Doing it on every iteration would make two nodes swap labels forever.
    label = min_neighbour if seed % 2 else least(min_neighbour, build_sort_key("node"))
    return edges.groupBy("node").agg(label["name"].alias("name"))


def _merge_nodes(edges: DataFrame, labels: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Relabel one endpoint and reverse the edge, twice. Edges are symmetric, so both ends have the same hot keys."""
    for _ in range(2):
        edges = skew_join(edges, labels, ["node"], hot=hot_keys).select(
            col("neighbour").alias("node"), col("name").alias("neighbour")
        )
    return edges.where(col("node") != col("neighbour")).distinct()
