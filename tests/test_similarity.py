"""Tests for the edit distance and set similarity joins against a brute-force baseline."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from orgatlas.jobs.relations import approx_similar_names
from orgatlas.operators import set_similarity
from orgatlas.operators.edit_distance import edit_distance_join
from orgatlas.plans.names import find_similar_names
from tests.support import (
    assert_rows_equal,
    get_max_partition_fraction,
    measured_work,
    collect_sorted_rows,
    run_sql,
)


def add_typos(rng: random.Random, text: str, alphabet: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def find_similar_pairs_brute_force(
    sets: dict[int, set], threshold: float
) -> list[tuple]:
    pairs = []
    for (id_a, set_a), (id_b, set_b) in itertools.combinations(sorted(sets.items()), 2):
        overlap = len(set_a & set_b)
        if (
            overlap
            and (similarity := overlap / (len(set_a) + len(set_b) - overlap))
            >= threshold
        ):
            pairs.append((id_a, id_b, similarity))
    return pairs


def test_edit_distance_join_finds_all_pairs_within_two_edits(spark):
    rng, alphabet = random.Random(9), "abø\N{FISH}"
    lengths = [*range(24), 40, 300] * 8
    targets = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    probes = {
        add_typos(rng, t, alphabet, n)
        for t in sorted(targets)
        for n in (1, 2, 2, 2, 2, 3)
    }
    left = spark.createDataFrame([(text,) for text in probes], "probe string")
    right = spark.createDataFrame([(text,) for text in targets], "target string")
    all_pairs = spark.createDataFrame(
        itertools.product(probes, targets), "a string, b string"
    )
    expected = all_pairs.withColumn("distance", F.levenshtein("a", "b")).where(
        "distance <= 2"
    )
    assert collect_sorted_rows(
        edit_distance_join(left, "probe", right, "target")
    ) == collect_sorted_rows(expected)


def assert_precision_and_recall(actual_df, expected: list[tuple]) -> None:
    """Assert correct scores, no duplicates or false positives, and 97% recall (100% for identical sets)."""
    rows = collect_sorted_rows(actual_df)
    assert {pair for pair in expected if pair[2] == 1} <= set(rows) <= set(expected)
    assert len(set(rows)) == len(rows) >= int(0.97 * len(expected))


def generate_overlapping_sets() -> list[set]:
    rng = random.Random(10)
    vocabulary = [rng.getrandbits(64) - 2**63 for _ in range(120)]
    sets = []
    for size in [1, 2, 3, 4, 7, 10, 20, 45, 48, 50, 60, 70] * 3:
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(6):
            extra_tokens = rng.sample(vocabulary, rng.randrange(size // 4 + 2))
            sets.append({*base_tokens[rng.randrange(size // 3 + 1) :], *extra_tokens})
    return sets


@pytest.fixture(scope="module")
def sets(spark):
    rows = enumerate(map(list, generate_overlapping_sets()))
    return spark.createDataFrame(rows, "id long, tokens array<long>")


@pytest.mark.parametrize("threshold", [0.7, 0.3, 1])
def test_similar_sets_meet_precision_and_recall_targets(sets, threshold):
    expected = find_similar_pairs_brute_force(
        dict(enumerate(generate_overlapping_sets())), threshold
    )
    assert_precision_and_recall(
        set_similarity.find_similar_sets(sets, threshold), expected
    )


def test_bucket_splitting_preserves_all_pairs(sets, monkeypatch):
    split_bucket_pairs = collect_sorted_rows(
        set_similarity.find_similar_sets(sets, 0.7)
    )
    constant_token_df = sets.selectExpr("id AS member", "0 AS token")
    monkeypatch.setattr(set_similarity, "_rarest_tokens", lambda *_: constant_token_df)
    assert_rows_equal(set_similarity.find_similar_sets(sets, 0.7), split_bucket_pairs)


def test_unranked_tokens_and_finer_partitioning_preserve_all_pairs(sets, monkeypatch):
    expected = collect_sorted_rows(set_similarity.find_similar_sets(sets, 0.7))
    for name in ("RANKED_TOKENS", "SETS_PER_ROUTE", "_KEYS_PER_SLICE"):
        monkeypatch.setattr(set_similarity, name, 40)
    assert_rows_equal(set_similarity.find_similar_sets(sets, 0.7), expected)


def test_colliding_dissimilar_sets_are_not_shuffled_as_pairs(spark, tmp_path):
    def generate_half_overlapping_sets(count: int):
        """Generate sets with 12 shared tokens and 12 more sampled from a pool of 200."""
        tokens_expr = "transform(sequence(1, 24), n -> if(n > 12, -n, pmod(xxhash64(id, n), 200)))"
        hashed_expr = f"array_distinct(transform({tokens_expr}, token -> xxhash64(token))) AS tokens"
        return spark.range(count, numPartitions=2).selectExpr("id", hashed_expr)

    shuffle_bytes = []
    for count in (1_000, 4_000):
        with measured_work(spark, tmp_path / str(count)) as metrics:
            set_similarity.find_similar_sets(
                generate_half_overlapping_sets(count), 0.7
            ).collect()
        shuffle_bytes.append(metrics["bytes_shuffled"])
    assert shuffle_bytes[1] < 4.2 * shuffle_bytes[0]
    assert (
        set_similarity.find_candidate_pairs(
            generate_half_overlapping_sets(1_000), Fraction(7, 10)
        ).count()
        < 1_000
    )


@pytest.mark.parametrize("data_set", ["sample", "awkward", "empty"])
def test_similar_names_meet_precision_and_recall_targets(spark, folders, data_set):
    trigrams = {}
    for row in run_sql("FROM stored_participants", folders[data_set]).to_pylist():
        name = " ".join((row["name"] or "").lower().split())
        if row["identifier"] is not None:
            trigrams[row["identifier"]] = {
                name[pos : pos + 3] for pos in range(len(name) - 2)
            }
    assert_precision_and_recall(
        approx_similar_names(spark, folders[data_set]),
        find_similar_pairs_brute_force(trigrams, 0.7),
    )


def test_pairs_for_skewed_name_are_distributed_across_partitions(
    scattered, monkeypatch
):
    monkeypatch.setattr(set_similarity, "TILE_SIZE", 5)
    same_name_df = scattered.range(200).selectExpr(
        "id AS identifier", "'SAMEIET' AS name"
    )
    pairs = find_similar_names(same_name_df)
    assert_rows_equal(
        pairs, [(a, b, 1.0) for a, b in itertools.combinations(range(200), 2)]
    )
    assert get_max_partition_fraction(pairs) < 0.4
