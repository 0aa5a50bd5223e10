"""Traverse graphs where each node has at most one outgoing edge, such as a parent or successor.

Pointer jumping doubles the distance covered on each iteration, so chains of length d take about
log2(d) iterations with one row of state per node. Depth is unbounded and cycles are detected.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.operators import joins
from orgatlas.operators.columns import union_by_name
from orgatlas.scratch import checkpoint_iteration


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow `edges` (node, target) from each node to a terminal node with no outgoing edge.

    Returns `node`, the terminal node `end`, its predecessor `before_end`, and the number of `hops`.
    The last three are null if the chain leads into a cycle.
    """
    initial_state = edges.selectExpr(
        "node", "target AS end", "node AS before_end", "1L AS hops", "false AS done"
    )
    state, metrics = checkpoint_iteration(initial_state, n_open=F.count("*"))
    n_edges = n_unresolved = metrics["n_open"]
    resolved_dfs: list[DataFrame] = []
    for iteration in count(1):
        if n_unresolved == 0:
            break
        lookup_df = union_by_name(state, *resolved_dfs).selectExpr(
            "node AS end", "struct(end, before_end, hops, done) AS ahead"
        )
        resolved_dfs.append(state.where("done"))
        active_df = state.where("NOT done")
        # Broadcast joins need no shuffle, so run several jumps per iteration when possible.
        for _ in range(4 if n_edges <= joins.BROADCAST_ROWS else 1):
            active_df = joins.look_up(
                active_df, lookup_df, n_edges, "end", ["node"]
            ).selectExpr(
                "node",
                "coalesce(ahead.end, end) AS end",
                "coalesce(ahead.before_end, before_end) AS before_end",
                "hops + coalesce(ahead.hops, 0) AS hops",
                "coalesce(ahead.done, true) AS done",
            )
        state, metrics = checkpoint_iteration(
            active_df, iteration, n_open=F.count_if(~F.col("done"))
        )
        # An acyclic chain resolves at least one node per iteration, so a stall leaves only cycles.
        if metrics["n_open"] == n_unresolved:
            break
        n_unresolved = metrics["n_open"]
    return union_by_name(state, *resolved_dfs).selectExpr(
        "node",
        *(
            f"if(done, {name}, NULL) AS {name}"
            for name in ("end", "before_end", "hops")
        ),
    )


def sum_descendants(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Sum integer `weight_cols` over each node's descendants in `nodes` (node, parent, weights).

    Returns one row per node with children. A node is never its own descendant; for a cycle member,
    every other node that leads into the cycle counts once. Totals are propagated upwards rather
    than enumerating ancestor pairs, which would be quadratic in the depth.
    """
    nodes = nodes.withColumn("parent", F.nullif("parent", "node"))
    sum_exprs = [F.sum(name).alias(name) for name in weight_cols]
    child_totals = nodes.groupBy(F.col("parent").alias("node")).agg(*sum_exprs)
    node_weights = nodes.select("node", "parent", F.struct(*weight_cols).alias("own"))
    parents, metrics = checkpoint_iteration(
        child_totals.join(node_weights, "node"), n_rows=F.count("*")
    )
    state, n_cycle_nodes = _propagate_to_ancestors(
        parents, weight_cols, metrics["n_rows"]
    )
    tree_totals = state.where("NOT reached").select("node", *weight_cols)
    if n_cycle_nodes == 0:
        return tree_totals

    # Every node that leads into a cycle is the direct child of exactly one parent that also does.
    parents_reaching_cycle = parents.join(
        state.where("jump IS NOT NULL").drop(*weight_cols), "node"
    )
    cycle_nodes = parents_reaching_cycle.where("reached").select("node", "loop", "own")
    cycle_totals = joins.salted_join(
        cycle_nodes,
        parents_reaching_cycle.groupBy("loop").agg(*sum_exprs),
        ["loop"],
        ["node"],
    )
    totals_excluding_self = [
        (F.col(name) - F.col("own")[name]).alias(name) for name in weight_cols
    ]
    return tree_totals.unionByName(cycle_totals.select("node", *totals_excluding_self))


def _propagate_to_ancestors(
    parents: DataFrame, weight_cols: Sequence[str], n_rows: int
) -> tuple[DataFrame, int]:
    """Propagate totals upwards by pointer jumping until only cycle members are still `reached`.

    `jump` is the ancestor at the current jump distance and `least` the minimum node id on the path
    to it. Once the path spans a whole cycle, the jump target's `least` is the cycle id, `loop`.
    """
    state = parents.selectExpr("node", "parent AS jump", "node AS least", *weight_cols)
    prev_n_reached = None
    for iteration in count(1):
        lookup_df = state.selectExpr(
            "node AS jump", "jump AS next_jump", "least AS loop"
        )
        advanced_df = joins.look_up(
            state.drop("loop"), lookup_df, n_rows, "jump", ["node"]
        ).selectExpr(
            "node",
            "next_jump AS jump",
            "least AS least_before",
            "loop",
            "false AS reached",
            *weight_cols,
        )
        contributions = state.where("jump IS NOT NULL").selectExpr(
            "jump AS node", "true AS reached", *weight_cols
        )
        next_state = (
            union_by_name(advanced_df, contributions)
            .groupBy("node")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("jump", "least_before", "loop", "reached")
                ),
                # Totals on a cycle double every iteration. They are unused and may overflow.
                *(F.try_sum(name).alias(name) for name in weight_cols),
            )
            .where("least_before IS NOT NULL")
            .withColumn("least", F.least("least_before", "loop"))
        )
        state, metrics = checkpoint_iteration(
            next_state,
            iteration,
            n_reached=F.count_if("reached"),
            n_unnamed=F.expr("count_if(reached AND least_before != loop)"),
        )
        if metrics["n_reached"] in (0, prev_n_reached) and metrics["n_unnamed"] == 0:
            return state, metrics["n_reached"]
        prev_n_reached = metrics["n_reached"]
