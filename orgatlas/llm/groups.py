"""Group linked near duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.llm.tasks import adaptive_left_join, store
from orgatlas.operators.components import connected_components


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def min_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum value in each node's connected component as `least`.

    `nodes` has columns (node, value) and `edges` has columns (a, b). Isolated nodes are omitted.
    """
    labelled, _ = store(nodes.join(connected_components(edges), "node"))
    component_mins = labelled.groupBy("component").agg(F.min("value").alias("least"))
    return adaptive_left_join(labelled, component_mins, "component").select(
        "node", "least"
    )
