"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration rehashes the nodes and merges each into its lowest-ranked neighbour. The graph is
expected to shrink by a constant factor per iteration regardless of topology, so a long chain needs
O(log n) iterations where label propagation would need one per edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.operators.joins import look_up
from orgatlas.scratch import checkpoint_iteration


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each non-isolated node in `edges` (integer columns a, b).

    The component label is an arbitrary node of that component.
    """
    mappings: list[tuple[DataFrame, int]] = []
    while True:
        iteration = len(mappings)
        canonical = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = checkpoint_iteration(
            canonical.distinct(), iteration, n_edges=F.count("*")
        )
        if metrics["n_edges"] == 0:
            break
        mapping = _find_min_neighbours(edges, iteration)
        max_nodes = 2 * metrics["n_edges"]
        mappings.append((mapping, max_nodes))
        # Relabel both endpoints: each pass relabels one and then swaps them.
        for _ in range(2):
            relabelled = look_up(
                edges.toDF("node", "b"), mapping, max_nodes, "node", ["b"]
            )
            edges = relabelled.selectExpr("b AS a", "component AS b")
    if not mappings:
        return edges.toDF("node", "component")

    labels, n_labels = mappings.pop()
    for mapping, n_nodes in reversed(mappings):
        joined = look_up(
            mapping, labels.toDF("component", "final"), n_labels, "component", ["node"]
        )
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
        n_labels = n_nodes
    return labels


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the neighbour (or itself) with the lowest hash in this iteration."""
    ranked = [
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("rank"),
            F.col(endpoint).alias("id"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("best")
    )
    return candidates.groupBy("node").agg(
        F.min_by("best.id", "best.rank").alias("component")
    )
