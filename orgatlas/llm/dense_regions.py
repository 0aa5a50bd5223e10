"""Compute exact link counts within groups of vectors without materializing the pairs.

Each group is partitioned into thin shells by angular distance from its centroid. By the triangle
inequality, two inner shells are fully linked and two distant shells have no links, so a tight
cluster of near duplicates needs no pairwise comparisons regardless of its size. The remaining shell
pairs are compared block by block, in tasks that emit only counts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.llm.arrays import lengths_to_offsets
from orgatlas.llm.tasks import store
from orgatlas.operators.joins import salted_join

BLOCK_ROWS = 2048

# Number of shells spanning the threshold angle.
_NUM_SHELLS = 32

# An angle computed from a cosine near 1 may be off by about 1e-8.
_ANGLE_MARGIN = 1e-6


def normalize_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize nonzero vectors without overflow, returning flattened values and offsets."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    values = values / np.maximum.reduceat(np.abs(values), offsets[:-1]).repeat(
        lengths
    ).astype(float)
    return (
        values / np.sqrt(np.add.reduceat(values**2, offsets[:-1])).repeat(lengths),
        offsets,
    )


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """For each `node`, sum the `copies` of the other linked nodes in its `region` as `n_others`.

    Nodes are linked if their cosine similarity is at least `threshold`. Within a region, `vector`
    values must be finite, nonzero and of the same dimension.
    """
    max_angle = math.acos(threshold)
    width = max(max_angle, _ANGLE_MARGIN) / _NUM_SHELLS
    shell_members = _assign_shells(members, width)
    planned = salted_join(
        shell_members,
        _plan_shell_comparisons(shell_members, max_angle, width),
        ["region", "shell"],
        ["node"],
    )

    own_block = F.struct("shell", F.pmod(F.xxhash64("node"), "n_blocks").alias("block"))
    other_block = F.struct("doubtful.shell", "block")
    tile = F.struct(
        "region", F.least(own_block, other_block), F.greatest(own_block, other_block)
    )
    tiles = (
        planned.withColumn("doubtful", F.explode("doubtful"))
        .withColumn("block", F.expr("explode(sequence(0, doubtful.n_blocks - 1))"))
        .select(
            "node",
            "copies",
            "unit",
            tile.cast("string").alias("tile"),
            (own_block <= other_block).alias("is_row"),
            (own_block >= other_block).alias("is_column"),
        )
    )
    tile_counts = tiles.groupBy("tile").applyInArrow(
        lambda rows: _count_tile_links(rows, threshold), "node long, n_others long"
    )
    known_counts = planned.selectExpr(
        "node", "certain - if(is_inner, copies, 0) AS n_others"
    )
    return (
        known_counts.union(tile_counts)
        .groupBy("node")
        .agg(F.sum("n_others").alias("n_others"))
    )


def _assign_shells(members: DataFrame, width: float) -> DataFrame:
    """Return each member's `unit` vector and its `shell` around the region's centroid."""

    @F.arrow_udf("array<double>")
    def normalize_udf(vectors: pa.Array) -> pa.Array:
        values, offsets = normalize_vectors(vectors)
        return pa.ListArray.from_arrays(offsets, values)

    normalized, _ = store(
        members.select(
            "region", "node", "copies", normalize_udf("vector").alias("unit")
        )
    )
    sums = (
        normalized.select("region", F.posexplode("unit"))
        .groupBy("region", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    # Avoid a zero centroid when the vectors cancel out. Any direction gives correct counts.
    sums = sums.withColumn("sum", F.expr("if(pos = 0 AND abs(sum) < 1e-9, 1e-9, sum)"))
    centroids, _ = store(
        sums.groupBy("region").agg(
            F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre"),
            F.sqrt(F.sum(F.col("sum") ** 2)).alias("norm"),
        )
    )
    cosine = F.expr(
        "reduce(zip_with(unit, centre, (a, b) -> a * b), 0D, (a, b) -> a + b) / norm"
    )
    shell = F.floor(
        F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0))) / width
    )
    with_centroids = salted_join(normalized, centroids, ["region"], ["node"])
    return store(with_centroids.select(*normalized.columns, shell.alias("shell")))[0]


def _plan_shell_comparisons(
    shell_members: DataFrame, max_angle: float, width: float
) -> DataFrame:
    """Per shell, count copies known to link (`certain`) and list shells to compare (`doubtful`)."""
    shells = shell_members.groupBy("region", "shell").agg(
        F.sum("copies").alias("weight"),
        F.ceil(F.count("*") / BLOCK_ROWS).alias("n_blocks"),
    )
    regions = shells.groupBy("region").agg(
        F.collect_list(F.struct("shell", "weight", "n_blocks")).alias("shells")
    )

    def is_linked(shell):
        return (F.col("shell") + shell + 2) * width <= max_angle - _ANGLE_MARGIN

    def is_too_far(shell):
        return (F.abs(F.col("shell") - shell) - 1) * width > max_angle + _ANGLE_MARGIN

    linked = F.filter("shells", lambda other: is_linked(other.shell))
    return regions.select("*", F.inline("shells")).select(
        "region",
        "shell",
        "n_blocks",
        is_linked(F.col("shell")).alias("is_inner"),
        F.aggregate(linked.weight, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "certain"
        ),
        F.filter("shells", lambda s: ~is_linked(s.shell) & ~is_too_far(s.shell)).alias(
            "doubtful"
        ),
    )


def _count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Count links between two blocks. In a self-comparison, each vector is both row and column."""
    node, copies, is_row, is_column = (
        tile[name].to_numpy() for name in ("node", "copies", "is_row", "is_column")
    )
    unit_vectors = (
        tile["unit"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    is_link = unit_vectors[is_row] @ unit_vectors[is_column].T >= threshold
    if (is_row & is_column).any():
        is_link = np.triu(is_link, 1)
    counts = np.zeros(len(tile))
    counts[is_row] += is_link @ copies[is_column].astype(float)
    counts[is_column] += copies[is_row].astype(float) @ is_link
    return pa.table({"node": node, "n_others": counts.astype(np.int64)}).filter(
        counts > 0
    )
