"""Test chain resolution, descendant sums and connected components against Python traversals."""

import random
from collections import defaultdict

import pytest

from orgatlas.jobs.relations import address_sharing_clusters
from orgatlas.jobs.sql import prepend_views
from orgatlas.operators import joins
from orgatlas.operators.components import connected_components
from orgatlas.operators.hierarchy import resolve_chains, sum_descendants
from tests.support import assert_rows_equal, run_sql


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Return a node-to-parent mapping that covers graph edge cases.

    Includes a deep chain, cycles of length 1, 2, 16 and 37, a chain leading into a cycle,
    a missing parent, and a star.
    """
    rng = random.Random(8)
    parent_map = {0: None} | {n: n - 1 for n in range(1, 150)} | {150: 9_999, 151: 150}
    for start, size in ((200, 1), (210, 2), (220, 16), (240, 37)):
        parent_map |= {start + n: start + (n + 1) % size for n in range(size)}
    parent_map |= {300: 240} | {n: n - 1 for n in range(301, 340)}
    parent_map |= {
        n: rng.choice([7, 7, rng.choice(list(parent_map))]) for n in range(400, 700)
    }
    node_ids = dict(
        zip([*parent_map, 9_999], rng.sample(range(-500, 5_000), len(parent_map) + 1))
    )
    return {node_ids[node]: node_ids.get(parent) for node, parent in parent_map.items()}


def trace_ancestors(parents: dict, node: int) -> tuple[list[int], bool]:
    """Return the path from `node` through its ancestors and whether it ends in a cycle."""
    path = [node]
    while (parent := parents.get(path[-1])) is not None and parent not in path:
        path.append(parent)
    return path, parent is not None


def find_connected_components(edges) -> list[set]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


def test_resolves_chains_of_any_length(spark, parents, either_join):
    edges = [(node, parent) for node, parent in parents.items() if parent is not None]
    expected = []
    for node, _ in edges:
        path, has_cycle = trace_ancestors(parents, node)
        expected.append(
            (node, *([None] * 3 if has_cycle else [path[-1], path[-2], len(path) - 1]))
        )
    assert_rows_equal(
        resolve_chains(spark.createDataFrame(edges, "node long, target long")), expected
    )


def test_sum_descendants_handles_cycles(spark, parents, either_join):
    totals = defaultdict(lambda: (0, 0))
    for node in parents:
        for ancestor in parents.keys() & trace_ancestors(parents, node)[0][1:]:
            totals[ancestor] = (totals[ancestor][0] + 1, totals[ancestor][1] + node)
    rows = [(node, parent, 1, node) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(
        rows, "node long, parent long, n long, weight long"
    )
    assert_rows_equal(
        sum_descendants(nodes_df, ["n", "weight"]),
        [(n, *sums) for n, sums in totals.items()],
    )


def test_connected_components_of_chains_stars_and_cycles(spark, parents, either_join):
    edges = [(node, parent) for node, parent in parents.items() if parent is not None]
    actual = defaultdict(set)
    for row in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        actual[row.component].add(row.node)
    expected = find_connected_components((a, b) for a, b in edges if a != b)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("data_set", ["sample", "awkward", "empty"])
def test_clusters_units_by_shared_address(spark, folders, data_set):
    addresses = run_sql(
        prepend_views("SELECT * FROM unit_places"), folders[data_set]
    ).to_pylist()
    units = run_sql(
        "SELECT organisasjonsnummer FROM register_units", folders[data_set]
    )[0]
    edges = [(unit, unit) for unit in units.to_pylist()]
    first_unit_by_address = {}
    for address in addresses:
        key = (
            address["landkode"],
            address["postnummer"],
            *address["adresse"].lower().split(),
        )
        unit = address["organisasjonsnummer"]
        edges.append((unit, first_unit_by_address.setdefault(key, unit)))
    assert_rows_equal(
        address_sharing_clusters(spark, folders[data_set]),
        [
            (unit, min(members), len(members))
            for members in find_connected_components(edges)
            for unit in members
        ],
    )
