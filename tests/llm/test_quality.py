import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orgatlas.llm.quality import (
    FEATURES,
    quality_score,
    extract_text_features,
    train_quality_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
)

# Transformations that turn synthetic text into low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " >> ".join(words),
    lambda words: " ".join(f"{word.upper()}?!" for word in words),
    lambda words: " ".join(words[:4] * 30),
    lambda words: " ".join(str(len(word) * i) for i, word in enumerate(words)),
]


def good(seed: int) -> str:
    return generate_text(seed, 40 + seed % 200, list(SYLLABLES)[seed % 3])


def bad(seed: int) -> str:
    return TEXT_CORRUPTIONS[seed % len(TEXT_CORRUPTIONS)](good(seed).split())


def table(spark, texts):
    return create_documents_df(spark, list(enumerate(texts)))


def scores(spark, model, texts) -> np.ndarray:
    scored_df = table(spark, texts).select(
        "doc_id", quality_score(F.col("text"), model)
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


def features(texts) -> np.ndarray:
    return extract_text_features(pa.array([text.encode() for text in texts]))


@pytest.mark.parametrize("n_bad", [100, 600])
def test_learns_from_positive_and_unlabelled_examples(spark, n_bad):
    trusted = [good(seed) for seed in range(2000, 2400)]
    web = [bad(seed) if seed < n_bad else good(seed) for seed in range(1000)]
    model = train_quality_model(table(spark, trusted), table(spark, web))
    assert model.prior == pytest.approx(1 - n_bad / 1000, abs=0.04)
    holdout_scores = scores(
        spark,
        model,
        [generate(seed) for generate in (good, bad) for seed in range(3000, 3200)],
    )
    assert (holdout_scores[:200] >= 0.5).all() and (holdout_scores[200:] < 0.5).all()

    positive_features = features(trusted)
    unlabelled_features = features(web)

    def compute_risk(weights):
        def logistic_loss(feature_matrix, label):
            return np.logaddexp(0, -label * feature_matrix @ weights).mean()

        negative_risk = logistic_loss(
            unlabelled_features, -1
        ) - model.prior * logistic_loss(positive_features, -1)
        return (
            model.prior * logistic_loss(positive_features, 1)
            + max(0, negative_risk)
            + 1.5e-4 * weights @ weights
        )

    perturbed_weights = model.weights + np.random.default_rng(0).normal(
        0, 0.2, (200, len(FEATURES))
    )
    assert (
        compute_risk(model.weights) <= min(map(compute_risk, perturbed_weights)) + 2e-3
    )


def test_features_are_independent_of_batching():
    texts = ["a b c", "a b c", "", "c", "c c", "Ä!", " ", good(1), bad(2), "x"]
    assert np.array_equal(
        features(texts), np.concatenate([features([text]) for text in texts])
    )


def test_handles_edge_case_documents(spark):
    edge_cases = [text for _, text in generate_edge_case_documents()]
    web = [*edge_cases, *map(bad, range(60)), *map(good, range(200))]
    model = train_quality_model(
        table(spark, [None, "", *map(good, range(90))]), table(spark, web)
    )
    *edge_case_scores, trailing_spam_score = scores(
        spark, model, [*edge_cases, generate_text(1, 5000) + " spam" * 50_000]
    )
    assert [0 < score < 1 for score in edge_case_scores] == [
        bool((text or "").strip()) for text in edge_cases
    ]
    assert trailing_spam_score < 0.5


@pytest.mark.parametrize(
    ("trusted", "web"), [([], []), ([], ["some text"]), (["some text"], [])]
)
def test_empty_training_set_yields_neutral_model(spark, trusted, web):
    model = train_quality_model(table(spark, trusted), table(spark, web))
    assert scores(spark, model, ["any text", None]).tolist() == [0.5, 0.0]
