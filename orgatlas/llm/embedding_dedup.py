"""Find near-duplicate vectors with NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector has a list of its nearest neighbours found so far. Lists are seeded from the
leaves of random-projection orderings and refined by joining neighbours of neighbours. A saturated
list, in which every entry meets the threshold, doubles its capacity. Saturation at maximum capacity
indicates a dense region, where listing all links would be quadratic. There, every discovered link
still contributes to connectivity, and links are counted exactly (`dense_regions.py`).

To estimate recall, batches of probe vectors are compared with all vectors until enough probes have
links or every vector has been probed. If recall is below the target once an iteration finds almost
no new links, the search is reseeded with new projections.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgatlas.llm.arrays import pack_bits, run_offsets
from orgatlas.llm.dense_regions import count_links, normalize_vectors
from orgatlas.llm.groups import min_per_component, spanning_forest_edges
from orgatlas.llm.tasks import (
    Batches,
    adaptive_left_join,
    quoted_col,
    store,
    sum_over_partitions,
)
from orgatlas.operators.dedup import first_per_key
from orgatlas.operators.joins import with_group_totals

# An edge with a null cosine only records that its endpoints are connected.
_EDGE_SCHEMA = "node long, neighbour long, cosine double"

# Maximum number of vectors per comparison block.
_BLOCK_SIZE = 256

# Expected misses among the linked probes at the target recall. A search with lower recall then has
# less than a 5% chance of missing none (the rule of three).
_EXPECTED_MISSES = 3


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters for NN-descent.

    Neighbour list capacity starts at `neighbours` and grows up to `max_neighbours`. Each seeding
    round uses `projections` random orderings. The search stops when recall on the probe vectors,
    sampled about `probes` at a time, reaches `target_recall`. A target of 1 probes all vectors.
    """

    neighbours: int = 8
    max_neighbours: int = 64
    projections: int = 8
    probes: int = 2000
    target_recall: float = 0.98
    max_steps: int = 24
    seed: int = 42


class NearDuplicateResult(NamedTuple):
    """The result of `find_near_duplicate_vectors`.

    `members` has vec_id, n_links, component_id, kept, and the `representative` of exact duplicates.
    `links` has one row per link between representatives: a, b, cosine. If both endpoints have at
    least `max_neighbours` links, the link may be counted in `members` without being listed here.
    `audited_recall` is None if all representatives were compared and no links exist.
    """

    members: DataFrame
    links: DataFrame
    audited_recall: float | None


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    threshold: float = 0.93,
    descent: NNDescentConfig = NNDescentConfig(),
) -> NearDuplicateResult:
    """Link vectors of equal label and dimension whose cosine similarity is at least `threshold`.

    Similarity is computed in double precision. A member's `n_links` counts the other vectors linked
    directly to it, including exact duplicates. Its `component_id` is the smallest ID in its
    connected component, and the vector with that ID is marked as `kept`.

    Rows are deduplicated by ID, keeping the first when ordered by label and vector. A row has no
    links if its ID or label is null, or if its vector is null, zero or has a null or non-finite
    element. Ties between neighbours go to the smaller ID. Empty input gives empty results. If the
    target recall is not reached in `max_steps`, the links found so far are returned with a warning.
    """
    df = vectors.select(
        quoted_col(id_col).cast("long").alias("vec_id"),
        (quoted_col(label_col) if label_col else F.lit(0)).alias("label"),
        quoted_col(vector_col).alias("vector"),
    )
    df, _ = store(_with_representatives(first_per_key(df, ["vec_id"])))
    nodes = df.where("vec_id = node").select(
        "node", "copies", F.xxhash64("label", F.size("vector")).alias("part"), "vector"
    )
    graph, summaries, recall = _run_nn_descent(nodes, threshold, descent)
    endpoints = F.least("node", "neighbour").alias("a"), F.greatest(
        "node", "neighbour"
    ).alias("b")
    links = (
        graph.where(F.col("cosine") >= threshold)
        .groupBy(*endpoints)
        .agg(F.max("cosine").alias("cosine"))
    )
    component = F.coalesce("least", "node", "vec_id")
    members = adaptive_left_join(
        df.select("vec_id", "node", "copies"), summaries, "node"
    ).select(
        "vec_id",
        F.expr("coalesce(n_others, 0) + coalesce(copies, 1) - 1").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.coalesce("node", "vec_id").alias("representative"),
    )
    return NearDuplicateResult(members, links, recall)


def _with_representatives(df: DataFrame) -> DataFrame:
    """Add the smallest ID (`node`) and size (`copies`) of each group of identical valid vectors."""
    is_valid = F.expr("""
        vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < double('inf'))
    """)
    # Combine two hashes into a 128-bit digest to count duplicates without shuffling the vectors.
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "label", "vector") for salt in range(2))
    )
    df = df.withColumn("digest", F.when(is_valid, digest))
    return with_group_totals(df, ["digest"], ["vec_id"], "copies", {"node": "vec_id"})


def _run_nn_descent(
    nodes: DataFrame, threshold: float, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame, float | None]:
    """Iterate to the target recall or `max_steps`; return the graph, node summaries and recall."""
    true_degrees = _sample_probe_degrees(nodes, threshold, descent)
    graph = None
    overflow_edges = []
    n_links = 0
    needs_seeds = True
    for step in range(descent.max_steps):
        if needs_seeds:
            candidates = _seed_edges(nodes.drop("copies"), threshold, descent, step)
        else:
            candidates = _neighbour_join(
                nodes.drop("copies"), graph, threshold, descent, step
            )
        candidates = candidates.withColumn("found_in", F.lit(step))
        edges, metrics = store(
            _select_top_neighbours(
                candidates if graph is None else candidates.union(graph),
                threshold,
                descent,
            ),
            n=F.count_if(F.col("fits") & (F.col("cosine") >= threshold)),
        )
        graph = edges.where("fits").drop("fits")
        overflow_edges.append(edges.where("NOT fits").drop("fits"))
        needs_seeds = not needs_seeds and metrics["n"] - n_links <= 0.001 * n_links
        n_links = metrics["n"]
        if needs_seeds or step == descent.max_steps - 1:
            links = graph.where(F.col("cosine") >= threshold)
            summaries = _summarize_nodes(
                nodes, links, overflow_edges, threshold, descent
            )
            recall = _estimate_recall(summaries, true_degrees)
            if recall is None or recall >= descent.target_recall:
                return graph, summaries, recall
    warnings.warn(
        f"recall is {recall:.3f} after {descent.max_steps} steps", stacklevel=3
    )
    return graph, summaries, recall


def _summarize_nodes(
    nodes: DataFrame,
    links: DataFrame,
    overflow_edges: list[DataFrame],
    threshold: float,
    descent: NNDescentConfig,
) -> DataFrame:
    """Return each linked node's copy-weighted degree (`n_others`) and component ID (`least`)."""

    def build_spanning_forests(batches: Batches) -> Batches:
        for batch in batches:
            forest = spanning_forest_edges(
                batch["node"].to_numpy(), batch["neighbour"].to_numpy()
            )
            yield pa.record_batch(list(forest), ["a", "b"])

    all_edges = reduce(DataFrame.union, overflow_edges, links).select(
        "node", "neighbour"
    )
    forest = all_edges.mapInArrow(build_spanning_forests, "a long, b long")
    components = min_per_component(nodes.selectExpr("node", "node AS value"), forest)
    weighted_links = links.join(
        nodes.selectExpr("node AS neighbour", "copies"), "neighbour"
    )
    degrees = weighted_links.groupBy("node").agg(
        F.sum("copies").alias("n_listed"),
        (F.count("*") >= descent.max_neighbours).alias("is_full"),
    )
    stats, metrics = store(
        components.join(degrees, "node", "left"), n_full=F.count_if("is_full")
    )
    if not metrics["n_full"]:
        return stats.selectExpr("node", "least", "n_listed AS n_others")
    regions = stats.where("is_full").selectExpr("least", "least AS region").distinct()
    dense = (
        adaptive_left_join(stats, regions, "least")
        .where("region IS NOT NULL")
        .join(nodes, "node")
    )
    counts = stats.join(count_links(dense, threshold), "node", "left")
    return store(
        counts.selectExpr("node", "least", "coalesce(n_others, n_listed) AS n_others")
    )[0]


def _seed_edges(
    nodes: DataFrame, threshold: float, descent: NNDescentConfig, step: int
) -> DataFrame:
    """Sort vectors by random-projection signature and compare them within each leaf.

    Leaves are capped by row count, so a dense region or skewed label only produces more leaves.
    """

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        signatures = np.empty((len(vectors), descent.projections), np.uint64)
        for dim in np.unique(dims):
            rng = np.random.default_rng([descent.seed, step])
            hyperplanes = rng.normal(size=(dim, 64 * descent.projections))
            sign_bits = _to_unit_matrix(vectors.filter(dims == dim)) @ hyperplanes > 0
            signatures[dims == dim] = pack_bits(sign_bits).reshape(
                -1, descent.projections
            )
        offsets = descent.projections * np.arange(len(vectors) + 1)
        return pa.ListArray.from_arrays(offsets, signatures.view(np.int64).ravel())

    def compare_leaves(batches: Batches) -> Batches:
        for leaves in _iter_key_groups(batches, ["projection", "part"], _BLOCK_SIZE):
            yield _to_edge_batch(
                [_leaf_edges(leaf, threshold, descent) for leaf in leaves]
            )

    exploded = F.posexplode(F.arrow_udf(compute_signatures, "array<long>")("vector"))
    sort_cols = ["projection", "part", "signature", "node"]
    partitioned = nodes.select(
        "*", exploded.alias("projection", "signature")
    ).repartitionByRange(*sort_cols)
    return partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
        compare_leaves, _EDGE_SCHEMA
    )


def _neighbour_join(
    nodes: DataFrame,
    graph: DataFrame,
    threshold: float,
    descent: NNDescentConfig,
    step: int,
) -> DataFrame:
    """Run a local join in each candidate pool and return edges that improve a neighbour list."""

    def compare_pools(batches: Batches) -> Batches:
        for pools in _iter_key_groups(batches, ["hub", "pool"]):
            yield _to_edge_batch([_pool_edges(pool, threshold) for pool in pools])

    # A list that can still grow accepts any link, regardless of its current similarities.
    cutoff = F.when(F.count("*") >= descent.max_neighbours, F.min("cosine")).when(
        F.count("*") >= descent.neighbours,
        F.least(F.min("cosine"), F.lit(math.nextafter(threshold, -1))),
    )
    # Materialize so that AQE can split the skewed join when a vector belongs to many pools.
    members, _ = store(
        nodes.join(graph.groupBy("node").agg(cutoff.alias("worst")), "node", "left")
    )
    pools = _build_candidate_pools(graph, threshold, descent, step).join(
        members.fillna(-1.0, "worst"), "node"
    )
    keys = ["hub", "pool"]
    return (
        pools.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(compare_pools, _EDGE_SCHEMA)
    )


def _build_candidate_pools(
    graph: DataFrame, threshold: float, descent: NNDescentConfig, step: int
) -> DataFrame:
    """Pool each hub's forward and reverse neighbours if they changed in the previous step.

    As in NN-descent, pools are sampled, because fully joining all expanded lists would be cubic in
    the cluster size. In addition, each node whose list has expanded but is not full picks a leader
    by minimum hash among itself and its linked neighbours. All of a leader's links are joined.
    """
    is_link = F.col("cosine") >= threshold
    seeded_hash = partial(F.xxhash64, F.lit(descent.seed), F.lit(step))
    min_endpoint = F.least(
        *(F.struct(seeded_hash(c), F.col(c).alias("id")) for c in ("node", "neighbour"))
    )
    leaders = (
        graph.where(is_link)
        .groupBy("node")
        .agg(F.count("*").alias("n"), F.min(min_endpoint)["id"].alias("hub"))
    )
    expanded = leaders.where(
        F.col("n").between(descent.neighbours, descent.max_neighbours - 1)
    )

    forward = graph.selectExpr("node AS hub", "neighbour AS node", "cosine", "found_in")
    reverse = graph.where(~is_link).selectExpr(
        "neighbour AS hub", "node", "cosine", "found_in"
    )
    hub_window = Window.partitionBy("hub")
    rank = F.row_number().over(
        hub_window.orderBy(~is_link, F.desc("found_in"), seeded_hash("hub", "node"))
    )
    sampled = (
        forward.union(reverse)
        .withColumn("draw", rank)
        .where(F.col("draw") <= 2 * descent.neighbours)
        .withColumn("changed_in", F.max("found_in").over(hub_window))
        .where(F.col("changed_in") == step - 1)
        .selectExpr("hub", "node", "0 AS pool")
        .distinct()
    )
    leader_links = forward.where(is_link).join(expanded.select("hub").distinct(), "hub")
    return sampled.union(leader_links.selectExpr("hub", "node", "1 AS pool"))


def _select_top_neighbours(
    edges: DataFrame, threshold: float, descent: NNDescentConfig
) -> DataFrame:
    """Select each node's nearest neighbours, doubling capacity until it exceeds the link count.

    Links beyond the maximum capacity and connectivity-only edges are returned with `fits` false.
    """
    rank_window = Window.partitionBy("node").orderBy(F.desc("cosine"), "neighbour")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_links = F.count_if(F.col("cosine") >= threshold).over(full_window)
    doublings = F.greatest(F.ceil(F.log2((n_links + 1) / descent.neighbours)), F.lit(0))
    capacity = F.least(
        descent.neighbours * F.pow(2, doublings), F.lit(descent.max_neighbours)
    )
    deduped = (
        edges.repartition("node")
        .groupBy("node", "neighbour", F.isnull("cosine"))
        .agg(F.max("cosine").alias("cosine"), F.min("found_in").alias("found_in"))
    )
    within_capacity = F.isnotnull("cosine") & (
        F.row_number().over(rank_window) <= capacity
    )
    ranked = deduped.select(*edges.columns, within_capacity.alias("fits"))
    return ranked.where(
        F.col("fits") | F.isnull("cosine") | (F.col("cosine") >= threshold)
    )


def _sample_probe_degrees(
    nodes: DataFrame, threshold: float, descent: NNDescentConfig
) -> dict[int, int]:
    """Compute exact `n_others` for enough linked probes to check recall, or all if too few."""
    n_nodes, degrees = nodes.count(), {}
    bucket = F.pmod(F.xxhash64(F.lit(descent.seed), "node"), n_nodes)
    for start in range(0, n_nodes, descent.probes):
        sample = nodes.where(
            bucket.between(start, start + descent.probes - 1)
        ).toArrow()
        if len(sample):
            degrees |= _compute_exact_degrees(nodes, sample, threshold)
        if len(degrees) * (1 - descent.target_recall) >= _EXPECTED_MISSES:
            break
    return degrees


def _compute_exact_degrees(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> dict[int, int]:
    """Compute `n_others` for the sampled nodes by blockwise brute force, omitting zero counts."""
    sample = sample.sort_by("part").append_column(
        "no", pa.array(np.arange(len(sample)))
    )
    probes = {
        g["part"][0]: g
        for groups in _iter_key_groups(sample.to_batches(), ["part"])
        for g in groups
    }
    ids = sample["node"].to_pylist()

    def count_probe_links(batches: Batches) -> Iterator[np.ndarray]:
        counts = np.zeros(len(ids))
        for blocks in _iter_key_groups(
            (batch.sort_by("part") for batch in batches), ["part"], _BLOCK_SIZE
        ):
            for block in blocks:
                if probe_group := probes.get(block["part"][0]):
                    is_link = probe_group["unit"] @ block["unit"].T >= threshold
                    is_link &= probe_group["node"][:, None] != block["node"]
                    counts[probe_group["no"]] += is_link @ block["copies"]
        yield counts

    degrees = sum_over_partitions(nodes, len(ids), count_probe_links)
    return {node: int(degree) for node, degree in zip(ids, degrees) if degree}


def _estimate_recall(
    summaries: DataFrame, true_degrees: dict[int, int]
) -> float | None:
    """Return the lower of the micro- and macro-averaged link recall over the probes."""
    if not true_degrees:
        return None
    probes = summaries.where(f"node IN ({', '.join(map(str, true_degrees))})")
    degrees = dict(probes.select("node", "n_others").collect())
    expected = np.array(list(true_degrees.values()))
    found = np.minimum([degrees.get(node, 0) for node in true_degrees], expected)
    return float(min(found.sum() / expected.sum(), (found / expected).mean()))


def _iter_key_groups(
    batches: Batches, keys: list[str], max_rows: int = 1 << 30
) -> Iterator[list[dict]]:
    """Group consecutive rows by `keys`, yielding the groups completed by each batch.

    Groups are split at `max_rows` rows. Each is a dict of NumPy columns, with the normalized
    vectors as the rows of `unit`.
    """

    def split_groups(rows: pa.RecordBatch) -> list[slice]:
        runs = pairwise(run_offsets(*(rows[key].to_numpy() for key in keys)).tolist())
        return [
            slice(i, min(i + max_rows, end))
            for start, end in runs
            for i in range(start, end, max_rows)
        ]

    def to_numpy_groups(rows: pa.RecordBatch, groups: list[slice]) -> list[dict]:
        vectors = rows["vector"]
        columns = {
            name: rows[name].to_numpy()
            for name in rows.schema.names
            if name != "vector"
        }
        return [
            {
                "unit": _to_unit_matrix(vectors[group]),
                **{k: values[group] for k, values in columns.items()},
            }
            for group in groups
        ]

    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        *complete, last = split_groups(rows)
        pending = [rows[last]]
        if complete:
            yield to_numpy_groups(rows, complete)
    yield from (to_numpy_groups(rows, [slice(0, len(rows))]) for rows in pending)


def _to_unit_matrix(vectors: pa.ListArray) -> np.ndarray:
    return normalize_vectors(vectors)[0].reshape(len(vectors), -1)


def _pairwise_cosines(unit_vectors: np.ndarray) -> np.ndarray:
    """Return an exactly symmetric cosine matrix, so both endpoints agree on whether they link."""
    products = unit_vectors @ unit_vectors.T
    np.fill_diagonal(products, -np.inf)
    return np.minimum(products, products.T)


def _leaf_edges(
    leaf: dict, threshold: float, descent: NNDescentConfig
) -> tuple[np.ndarray, ...]:
    """Return each vector's nearest neighbours in the leaf and up to `max_neighbours` links."""
    cosines = _pairwise_cosines(leaf["unit"])

    def top_k_mask(k: int) -> np.ndarray:
        k = min(k, len(cosines) - 1)
        mask = np.zeros(cosines.shape, bool)
        np.put_along_axis(mask, np.argpartition(-cosines, k)[:, :k], True, axis=1)
        return mask

    links = is_link = cosines >= threshold
    if is_link.sum(axis=1).max() > descent.max_neighbours:
        links = is_link & top_k_mask(descent.max_neighbours)
    return _build_candidate_edges(
        leaf["node"], cosines, links | top_k_mask(descent.neighbours // 2), is_link
    )


def _pool_edges(pool: dict, threshold: float) -> tuple[np.ndarray, ...]:
    """Return the pairs in a pool whose similarity exceeds the node's cutoff (`worst`)."""
    cosines = _pairwise_cosines(pool["unit"])
    is_link = cosines >= threshold
    return _build_candidate_edges(
        pool["node"], cosines, cosines > pool["worst"][:, None], is_link
    )


def _build_candidate_edges(
    node_ids: np.ndarray,
    cosines: np.ndarray,
    is_candidate: np.ndarray,
    is_link: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the candidate edges plus a spanning forest of the omitted links, with NaN cosines."""
    src, dst = np.nonzero(is_candidate)
    values = cosines[src, dst]
    omitted = is_link & ~is_candidate
    if omitted.any():
        child, root = spanning_forest_edges(*np.nonzero(omitted))
        src = np.r_[src, child]
        dst = np.r_[dst, root]
        values = np.r_[values, child * np.nan]
    return node_ids[src], node_ids[dst], values


def _to_edge_batch(candidates: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = (
        pa.array(np.concatenate(parts), from_pandas=True) for parts in zip(*candidates)
    )
    return pa.record_batch(list(columns), ["node", "neighbour", "cosine"])
