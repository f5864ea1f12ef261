"""Distributed connected components for graphs of arbitrary size and topology."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.runtime import map_partitions
from holdfast.workspace import ScratchSpace

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame,
    scratch: ScratchSpace,
    edges_per_task: int = EDGES_PER_TASK,
    depth: int = 0,
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the smallest reachable node ID.

    Applies graph contraction (Łącki, Mirrokni and Włodarczyk, 2018) until at most ``edges_per_task``
    edges remain. Each round merges every node into its minimum-hash neighbour, which shrinks even
    a path graph by a constant factor. Nodes that only have self-loops are omitted.
    """
    edges = scratch.table(edges.select("a", "b").filter("a != b"))
    if edges.count() <= edges_per_task:
        return scratch.table(
            map_partitions(edges.coalesce(1), _label, "node long, component long")
        )

    adjacency = edges.select(
        F.expr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
    )
    leader = F.min_by("neighbour", F.xxhash64(F.lit(depth), "neighbour"))
    leaders = scratch.table(adjacency.groupBy("node").agg(leader.alias("leader")))
    contracted = edges.join(leaders.toDF("a", "new_a"), "a").join(
        leaders.toDF("b", "new_b"), "b"
    )
    components = connected_components(
        contracted.select("new_a", "new_b").toDF("a", "b").distinct(),
        scratch,
        edges_per_task,
        depth + 1,
    )
    joined = leaders.join(components.toDF("leader", "group"), "leader", "left")
    node_groups = scratch.table(
        joined.select("node", F.coalesce("group", "leader").alias("group"))
    )
    component_ids = scratch.table(
        node_groups.groupBy("group").agg(F.min("node").alias("component"))
    )
    return scratch.table(
        node_groups.join(component_ids, "group").select("node", "component")
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and component IDs of an in-memory graph, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    return nodes, nodes[parents]


def _label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield local_connected_components(edges["a"].to_numpy(), edges["b"].to_numpy())
