import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orgatlas.llm.groups import spanning_forest_edges
from orgatlas.llm.simhash_dedup import (
    drop_near_duplicates,
    find_hamming_links,
    simhash,
    simhash_groups,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def compute_reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words][
        : len(words)
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_hamming_distance(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rows = [(i, generate_text(i, 50)) for i in range(2, 30)]
    rows += [
        (100 + i, f"{generate_text(7, 900)} {generate_text(i, 2)}") for i in range(40)
    ]
    return [
        *rows,
        (200, rows[3][1].upper().replace(" ", "\t ")),
        *generate_edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def expected(corpus) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, to_signed_int64(compute_reference_simhash(text)))
        for doc_id, text in corpus
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 3)
    )
    min_doc_ids = {
        fingerprint: min(
            (
                i
                for i, other in doc_fingerprints
                if other in components[fingerprint] and i
            ),
            default=None,
        )
        for fingerprint in fingerprints
    }
    return [
        (doc_id, fingerprint, min_doc_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_groups_match_brute_force(spark, corpus, expected):
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 100})
        > 3
    )
    assert_rows_equal(simhash_groups(create_documents_df(spark, corpus)), expected)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_deduplication_keeps_one_original_row_per_group(
    scattered, corpus, expected, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("orgatlas.llm.tasks.BROADCAST_ROWS", broadcast_rows)
    documents_df = create_documents_df(scattered, corpus)
    deduplicated_df = drop_near_duplicates(documents_df)
    rows = collect_sorted_rows(deduplicated_df)
    representative_ids = [
        doc_id for doc_id, _, component in set(expected) if doc_id == component
    ]
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row[0] for row in rows), key=str) == sorted(
        representative_ids, key=str
    )
    assert set(rows) <= set(collect_sorted_rows(documents_df))


@pytest.mark.parametrize(
    ("distance", "cell_variants"), [(3, 20_000), (4, 1 << 22), (1, 1 << 22)]
)
def test_hamming_link_components_match_brute_force(scattered, distance, cell_variants):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    for parent_index in [*range(40), *range(80), *[0] * 60]:
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        fingerprints.append(
            fingerprints[parent_index] ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = {to_signed_int64(value) for value in fingerprints}
    fingerprints_df = scattered.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(
        find_hamming_links(fingerprints_df, distance, cell_variants)
    )
    pairs = find_pairs_within_hamming_distance(fingerprints, distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert len(edges) <= len(pairs)


def test_single_shingle_fingerprint_equals_its_hash(spark):
    texts_df = spark.createDataFrame([("Two  Wörds",)], "text string")
    assert_rows_equal(
        texts_df.select(simhash(F.col("text")) == F.xxhash64(F.lit("two wörds"))),
        [(True,)],
    )


def test_spanning_forest_edges_point_to_component_minimum():
    src, dst = np.random.default_rng(1).integers(0, 300, (2, 200))
    components = find_connected_components({*src, *dst}, zip(src, dst))
    expected = {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
    assert dict(zip(*spanning_forest_edges(src, dst))) == expected


def test_handles_empty_input(spark):
    assert simhash_groups(create_documents_df(spark, [])).count() == 0
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
