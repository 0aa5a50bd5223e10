import numpy as np
import pytest

from orgatlas.llm import dense_regions, embedding_dedup
from orgatlas.llm.embedding_dedup import NNDescentConfig, find_near_duplicate_vectors
from tests.llm.corpus import add_conflicting_columns
from tests.llm.test_simhash_dedup import find_connected_components
from tests.support import assert_rows_equal, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def search(spark, rows: list[tuple], **options):
    df = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(3))
    return find_near_duplicate_vectors(df, label_col="label", **options)


def compute_exact_edges(vectors: np.ndarray) -> set[tuple[int, int]]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return set(
        map(tuple, np.argwhere(np.triu(normalized @ normalized.T >= 0.93, 1)).tolist())
    )


def compute_degrees(edges: set[tuple[int, int]], n_nodes: int) -> np.ndarray:
    return np.bincount(np.ravel(list(edges)), minlength=n_nodes)


def to_embedding_rows(vectors: np.ndarray) -> list[tuple]:
    return [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]


def test_clusters_exceeding_neighbour_and_leaf_limits_and_pairs_near_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1200, 32))
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                base_vectors[:300] + rng.normal(0, 0.36, (300, 32)),
                base_vectors[500] + rng.normal(0, 0.05, (600, 32)),
                base_vectors[501] + rng.normal(0, 0.28, (200, 32)),
            ]
        )
    )
    result = search(spark, to_embedding_rows(vectors))
    edges = {(a, b) for a, b, _ in collect_sorted_rows(result.links)}
    exact_edges = compute_exact_edges(vectors)
    assert edges <= exact_edges
    members = result.members.toPandas().sort_values("vec_id")
    degrees = members.n_links.to_numpy()
    exact_degrees = compute_degrees(exact_edges, len(vectors))
    assert (degrees == exact_degrees)[exact_degrees >= 64].all() and (
        degrees <= exact_degrees
    ).all()
    assert (degrees >= compute_degrees(edges, len(vectors))).all()
    recall = (degrees[exact_degrees > 0] / exact_degrees[exact_degrees > 0]).mean()
    assert recall >= 0.98 and result.audited_recall == pytest.approx(recall, abs=0.01)
    component_edges = edges | {
        (a, b) for a, b in exact_edges if min(exact_degrees[a], exact_degrees[b]) >= 64
    }
    roots = {
        node: min(group)
        for node, group in find_connected_components(
            range(len(vectors)), component_edges
        ).items()
    }
    assert_rows_equal(
        result.members,
        [(i, int(degrees[i]), roots[i], roots[i] == i, i) for i in roots],
    )


def test_dense_cluster_is_counted_without_materializing_all_pairs(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=32) + rng.normal(0, 0.1, (5_000, 32))
    result = search(
        spark, to_embedding_rows(np.concatenate([cluster, rng.normal(size=(500, 32))]))
    )
    assert_rows_equal(
        result.members.groupBy("n_links", "kept").count(),
        [(4_999, True, 1), (4_999, False, 4_999), (0, True, 500)],
    )
    assert result.links.count() <= 64 * 5_000


def test_edge_outside_both_neighbour_lists_still_connects_components(spark):
    angles = np.r_[
        np.linspace(0, 0.1, 20), np.linspace(0.1, 0.2, 20) + np.arccos(0.93) - 0.001
    ]
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    result = search(
        spark,
        to_embedding_rows(vectors),
        descent=NNDescentConfig(neighbours=4, max_neighbours=8),
    )
    expected = [(i, 19 + (i in (19, 20)), 0) for i in range(40)]
    assert_rows_equal(
        result.members.select("vec_id", "n_links", "component_id"), expected
    )


@pytest.mark.parametrize("threshold", [0.93, -0.2])
def test_link_counts_are_exact_for_any_region_shape(spark, monkeypatch, threshold):
    monkeypatch.setattr(dense_regions, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(3)
    regions = [
        1 + rng.normal(0, 0.25, (200, 3)),
        np.array([[1.0, 0], [-1, 0]]),
        np.ones((1, 5)),
    ]
    rows, expected = [], []
    for region, vectors in enumerate(regions):
        normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        nodes = 1000 * region + np.arange(len(normalized))
        copies = rng.integers(1, 4, len(normalized))
        rows += zip(
            [region] * len(normalized),
            nodes.tolist(),
            copies.tolist(),
            vectors.tolist(),
        )
        expected += zip(
            nodes.tolist(),
            ((normalized @ normalized.T >= threshold) @ copies - copies).tolist(),
        )
    members_df = spark.createDataFrame(
        rows, "region long, node long, copies long, vector array<double>"
    )
    assert_rows_equal(dense_regions.count_links(members_df, threshold), expected)


def test_warns_when_search_stops_below_target_recall(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(1500, 32))
    rows = to_embedding_rows(
        np.concatenate(
            [base_vectors, base_vectors + rng.normal(0, 0.3, base_vectors.shape)]
        )
    )
    with pytest.warns(UserWarning, match="recall"):
        stopped_early = search(
            spark, rows, descent=NNDescentConfig(projections=1, max_steps=1)
        )
    converged = search(
        spark, rows, descent=NNDescentConfig(projections=1, target_recall=0.9)
    )
    assert stopped_early.audited_recall < 0.9 <= converged.audited_recall


def test_recall_audit_samples_until_it_finds_rare_edges(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(300, 32))
    vectors = np.concatenate(
        [base_vectors, base_vectors[:3] + rng.normal(0, 0.05, (3, 32))]
    )
    rows = [(node, 1, 0, vector) for node, vector in enumerate(vectors.tolist())]
    nodes_df = spark.createDataFrame(
        rows, "node long, copies long, part long, vector array<double>"
    )
    probe_degrees = embedding_dedup._sample_probe_degrees(
        nodes_df, 0.93, NNDescentConfig(probes=80)
    )
    assert probe_degrees == dict.fromkeys([0, 1, 2, 300, 301, 302], 1)


def test_recall_is_none_when_no_edges_exist(spark):
    assert search(spark, to_embedding_rows(np.eye(3))).audited_recall is None


def test_handles_duplicates_labels_and_invalid_vectors(scattered):
    rows = [(i, [1.0, 0.0], 1) for i in range(100, 400)]
    rows += [
        (1, [1.0, 0.3], 1),
        (1, [1.0, 0.3], 1),
        (2, [1e200, 0.7e200], 1),
        (3, [1.0, 0.0], 2),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows += [(10 + i, vector, 1) for i, vector in enumerate(invalid)]
    rows += [
        (17, [0.0, 0.0], 1),
        (18, [1.0, 0.0], None),
        (19, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
    ]
    expected = [(i, 300, 1, False, 100) for i in range(100, 400)]
    expected += [(1, 301, 1, True, 1), (2, 1, 1, False, 2)]
    expected += [(i, 0, i, True, i) for i in (3, *range(10, 20), None)]
    assert_rows_equal(search(scattered, rows).members, expected)


def test_empty_table(spark):
    result = search(spark, [])
    assert result.members.count() == result.links.count() == 0
