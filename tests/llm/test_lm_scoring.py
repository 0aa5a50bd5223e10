import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orgatlas.llm.arrays import lengths_to_offsets
from orgatlas.llm.gru import EOS_TOKEN_ID, Gru, TrainingConfig
from orgatlas.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
)

TINY_GRU = Gru(embedding=3, hidden=4, n_classes=3, class_size=2)
HOLDOUT_FILTER = "doc_id % 7 = 2"


def generate_random_weights() -> np.ndarray:
    size = len(TINY_GRU.initial_weights(np.ones(TINY_GRU.n_symbols), seed=0))
    return np.random.default_rng(0).normal(0, 0.7, size)


def compute_reference_gru_score(weights: np.ndarray, token_ids) -> float:
    """Compute the log-likelihood one token at a time using the standard GRU equations."""
    w = TINY_GRU._parts(weights)
    log_likelihood = 0.0
    prev_token_id = EOS_TOKEN_ID
    for token_id in token_ids:
        if prev_token_id == EOS_TOKEN_ID:
            state = np.zeros(TINY_GRU.hidden)
        input_proj = np.split(w.input @ w.embedding[prev_token_id] + w.bias[:, 0], 3)
        hidden_proj = np.split(w.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[k] - hidden_proj[k])) for k in range(2)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(token_id, TINY_GRU.class_size)
        for matrix, target in ((w.classes, class_id), (w.members[class_id], member_id)):
            exp_logits = np.exp(matrix @ np.append(state, 1))
            log_likelihood += np.log(exp_logits[target] / exp_logits.sum())
        prev_token_id = token_id
    return log_likelihood


def compute_unigram_scores(rows: list[tuple]) -> list[tuple]:
    def tokenize(text):
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    holdout_mask = [
        doc_id is not None and doc_id > 0 and doc_id % 7 == 2 for doc_id, _ in rows
    ]
    counts = Counter(
        t
        for (_, text), held_out in zip(rows, holdout_mask)
        if not held_out
        for t in tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            held_out,
            len(tokenize(text)),
            sum(t in counts for t in tokenize(text)),
            counts.total(),
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokenize(text)),
        )
        for (doc_id, text), held_out in zip(rows, holdout_mask)
    ]


def test_hidden_state_persists_through_each_sequence():
    rng = np.random.default_rng(1)
    weights = generate_random_weights()
    sequences = [
        [*rng.integers(1, TINY_GRU.n_symbols, size), EOS_TOKEN_ID]
        for size in (0, 9000, 5, 2000, 5)
    ]
    token_ids = np.concatenate(sequences)
    offsets = lengths_to_offsets([len(seq) for seq in sequences])
    expected = [compute_reference_gru_score(weights, seq) for seq in sequences]
    assert TINY_GRU.log_likelihoods(weights, token_ids, offsets) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    weights = generate_random_weights()
    targets = np.array([[3, 5, EOS_TOKEN_ID, 2, 4, 4], [1, 1, 2, 5, 3, EOS_TOKEN_ID]])
    inputs = np.column_stack([[EOS_TOKEN_ID, EOS_TOKEN_ID], targets[:, :-1]])
    gradient, _ = TINY_GRU.gradient(
        weights, inputs.T, targets.T, np.zeros((TINY_GRU.hidden, 2))
    )

    def loss(perturbed_weights: np.ndarray) -> float:
        return -sum(
            compute_reference_gru_score(perturbed_weights, seq) for seq in targets
        )

    numerical_gradient = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_training_learns_dependencies_longer_than_bptt_window():
    rng = np.random.default_rng(2)
    sequences = [
        [first, 1] * 12 + [1] * 6 + [first, EOS_TOKEN_ID]
        for first in rng.integers(2, 4, 1500)
    ]
    weights = TINY_GRU.initial_weights(np.ones(TINY_GRU.n_symbols), seed=0)
    TrainingConfig(window=4, min_updates=1500).fit(
        TINY_GRU, weights, np.concatenate(sequences), pace=1
    )
    corrupted = [*sequences[0][:-2], 5 - sequences[0][0], EOS_TOKEN_ID]
    assert (
        compute_reference_gru_score(weights, sequences[0])
        > compute_reference_gru_score(weights, corrupted) + 1
    )


@pytest.mark.parametrize("frequent_words", [1 << 18, 20])
def test_unigram_baseline_is_exact_and_gru_outperforms_it(scattered, frequent_words):
    rows = [
        (i, generate_text(i, 400, list(SYLLABLES)[i % 3])) for i in range(210)
    ] + generate_edge_case_documents()
    scored_df = score_documents(
        create_documents_df(scattered, rows),
        F.expr(HOLDOUT_FILTER),
        frequent_words=frequent_words,
    )
    actual, expected = (
        sorted(scores, key=lambda row: repr(tuple(row[:4])))
        for scores in (scored_df.collect(), compute_unigram_scores(rows))
    )
    assert [tuple(row[:5]) for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected]
    )
    assert all(-math.inf < row.score < 0 for row in actual)
    holdout_rows = [row for row in actual if row.held_out and row.doc_id < 210]
    assert (
        np.mean([(row.score - row.base_score) / row.n_tokens for row in holdout_rows])
        > 0.1
    )


@pytest.mark.parametrize(
    "rows", [[], [(2, "never learned"), (9, None)], [(1, None), (2, "word")]]
)
def test_empty_or_minimal_training_data(spark, rows):
    actual = sorted(
        score_documents(
            create_documents_df(spark, rows), F.expr(HOLDOUT_FILTER)
        ).collect()
    )
    assert [tuple(row[:6]) for row in actual] == [
        pytest.approx(row) for row in compute_unigram_scores(rows)
    ]
    assert all(-math.inf < row.score < 0 for row in actual)
