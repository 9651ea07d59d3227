"""Compute connected components from edges generated across tasks, without materializing the full edge list.

Based on Lattanzi et al., "Filtering: a method for solving graph problems in MapReduce" (SPAA 2011). Each task
contracts its edges into local components. Components from different tasks that share a node are connected in a
smaller graph, and the process repeats until no edges remain.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from clickloom.operators.joins import HotKeys, skew_join
from clickloom.scratch import materialize

MEMBERS_SCHEMA = "node bigint, root bigint"
LINKS_PER_TASK = 1_000_000


def contract_edges(edges: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Return `MEMBERS_SCHEMA` rows mapping each endpoint in `edges` to the smallest node in its component.

    Memory scales with the node count rather than the edge count, which is a thousand times larger in dense components.
    """
    buffer = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    pending_count = 0
    for left, right in edges:
        buffer.append((left.view(np.int64), right.view(np.int64)))
        pending_count += len(left)
        if pending_count > LINKS_PER_TASK:
            buffer = [_smallest_reachable(buffer)]
            pending_count = 0
    return pa.record_batch(list(_smallest_reachable(buffer)), names=["node", "root"])


def _smallest_reachable(
    edges: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    lefts, rights = zip(*edges)
    nodes, endpoint_indices = np.unique(
        np.concatenate(lefts + rights), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return nodes, nodes[parents]


def merge_components(members: DataFrame, node_count: int) -> DataFrame:
    """Return one `MEMBERS_SCHEMA` row per node, with the smallest node in its global component as the root.

    `members` is the output of `contract_edges` from any number of tasks, covering at most `node_count` nodes.
    """
    levels = []
    while True:
        # A node has at most one root per task.
        node_roots = materialize(
            members.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        root = array_min("roots").alias("root")
        levels.append(node_roots.select("node", root))
        edges = node_roots.select(explode("roots").alias("node"), root).where(
            col("node") != col("root")
        )
        task_count = math.ceil(edges.count() / LINKS_PER_TASK)
        if task_count <= 1:
            break
        members = _colocate_edges(
            edges.distinct(), task_count, seed=len(levels)
        ).mapInArrow(_contract_batches, MEMBERS_SCHEMA)

    merged = edges.repartition(1).mapInArrow(_contract_batches, MEMBERS_SCHEMA)
    for level in reversed(levels):
        root_mapping = merged.select(
            col("node").alias("root"), col("root").alias("top")
        )
        joined = skew_join(
            level,
            root_mapping,
            ["root"],
            "left",
            HotKeys.find(level, ["root"], node_count),
        )
        merged = materialize(
            joined.select("node", coalesce("top", "root").alias("root"))
        )
    return merged


def _colocate_edges(edges: DataFrame, tasks: int, seed: int) -> DataFrame:
    """Range-partition edges by a random endpoint so chains contract. Unlike hashing, this splits high-degree nodes."""
    endpoint_hashes = [xxhash64(lit(seed), endpoint) for endpoint in ("node", "root")]
    return edges.repartitionByRange(
        tasks, least(*endpoint_hashes), greatest(*endpoint_hashes)
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield contract_edges(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )
