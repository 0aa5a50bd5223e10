from collections import Counter

import numpy as np
import pytest

from orgatlas.llm import mixing
from orgatlas.llm.mixing import MixtureTargets, fit_mixture, tempered_weights
from orgatlas.llm.subword_classifier import SubwordTrainingConfig, train_classifier
from tests.llm.corpus import (
    SYLLABLES,
    generate_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_text(seed, 100, lang), lang)
        for seed in range(40)
        for lang in SYLLABLES
    ]
    labelled_df = spark.createDataFrame(rows, "text string, label string")
    return train_classifier(labelled_df, SubwordTrainingConfig(updates=2000))


@pytest.fixture(scope="module")
def documents(spark):
    """Return a corpus skewed towards English and one source, with many bilingual documents."""
    language_pairs = [("en", "en")] * 4 + [
        ("en", "de"),
        ("en", "ru"),
        ("de", "de"),
        ("de", "ru"),
        ("ru", "ru"),
    ]
    rows = [
        (
            i,
            " ".join(
                generate_text(i, 20 + i % 30, lang) for lang in language_pairs[i % 9]
            ),
            "aaaaabc"[i % 7],
        )
        for i in range(1500)
    ]
    return add_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(3))


def test_expected_and_sampled_token_counts_match_targets(documents, classifier):
    targets = MixtureTargets(
        {"de": 6, "en": 1, "ru": 3}, {"a": 2, "b": 1, None: 1}, tokens=80_000
    )
    mixture = fit_mixture(documents, classifier, targets)
    rates = mixture.rates.toPandas()
    posteriors = np.stack(rates.posterior)
    tokens = rates.rate * rates.n_tokens
    assert ((posteriors > 0.05) & (posteriors < 0.95)).any(axis=1).mean() > 0.1
    assert rates.rate.min() == 0
    assert tokens @ posteriors == pytest.approx([48_000, 8_000, 24_000], abs=30)
    tokens_by_source = tokens.groupby(np.maximum(rates.doc_id % 7, 4)).sum().tolist()
    assert tokens_by_source == pytest.approx([40_000, 20_000, 20_000], abs=30)
    expected = [entry["expected"] for entry in mixture.report]
    assert expected == pytest.approx([*(tokens @ posteriors), *tokens_by_source])
    assert (rates.copies * rates.n_tokens) @ posteriors == pytest.approx(
        expected[:3], rel=0.12
    )

    assert get_physical_plan(mixture.sample(documents)).count("ArrowEvalPython") == 1
    sample = mixture.sample(documents).toPandas()
    assert Counter(sample.doc_id) == +Counter(dict(zip(rates.doc_id, rates.copies)))
    assert (
        not sample.duplicated(["doc_id", "copy_no"]).any() and sample.columns.is_unique
    )


def test_infeasible_targets_clip_rates_to_bounds(documents, classifier):
    mixture = fit_mixture(
        documents, classifier, MixtureTargets({"ru": 9, "absent": 1}, max_rate=2)
    )
    rates = mixture.rates.toPandas()
    assert rates.rate.between(0, 2).all()
    assert (rates.rate[rates.doc_id % 9 == 8] == 2).all()
    assert (rates.rate[rates.doc_id % 9 < 4] == 0).all()


def test_handles_edge_case_documents(spark, classifier):
    rows = [
        (*row, None if i % 2 else "a")
        for i, row in enumerate(generate_edge_case_documents())
    ]
    documents_df = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    mixture = fit_mixture(documents_df, classifier, MixtureTargets(tokens=None))
    actual = sorted((r.n_tokens, r.rate, r.copies) for r in mixture.rates.collect())
    token_counts = sorted(len((text or "").encode().split()) for _, text, _ in rows)
    assert actual == [
        (count, float(count > 0), int(count > 0)) for count in token_counts
    ]
    assert mixture.sample(documents_df).count() == sum(
        count > 0 for count in token_counts
    )


def test_tempered_weights_are_computed_per_source(spark):
    sources_df = spark.createDataFrame(
        [("a",)] * 9 + [("b",)] + [(None,)] * 4, "source string"
    )
    assert dict(tempered_weights(sources_df, "source").collect()) == {
        "a": 3,
        "b": 1,
        None: 2,
    }
    assert dict(tempered_weights(sources_df, "source", 1).collect()) == {
        "a": 9,
        "b": 1,
        None: 4,
    }


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_high_cardinality_sources_meet_token_targets(
    scattered, classifier, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", broadcast_rows, raising=False)
    doc_counts = {f"site{i}": 4 if i < 500 else 1 for i in range(2500)} | {None: 9}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, generate_text(i, 10 + i % 20), source) for i, source in enumerate(sources)
    ]
    documents_df = scattered.createDataFrame(rows, SCHEMA).coalesce(3)
    targets = MixtureTargets(
        sources=tempered_weights(documents_df, "source"), tokens=30 * 3003
    )
    mixture = fit_mixture(documents_df, classifier, targets)
    rates = mixture.rates.collect()
    tokens_by_source = Counter()
    for row in rates:
        tokens_by_source[sources[row.doc_id]] += row.rate * row.n_tokens
    ratios = np.array(
        [
            tokens_by_source[source] / (30 * count**0.5)
            for source, count in doc_counts.items()
        ]
    )
    assert (ratios.min(), ratios.max()) == pytest.approx((1, 1), rel=0.001)
    sampled_counts = Counter(
        row.doc_id for row in mixture.sample(documents_df).collect()
    )
    assert sampled_counts == +Counter({row.doc_id: row.copies for row in rates})


def test_handles_empty_input_and_rejects_negative_weights(spark, classifier):
    empty_df = spark.createDataFrame([], SCHEMA)
    mixture = fit_mixture(
        empty_df,
        classifier,
        MixtureTargets({"en": 1}, tempered_weights(empty_df, "source")),
    )
    assert mixture.rates.collect() == mixture.sample(empty_df).collect() == []
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(empty_df, classifier, MixtureTargets({"en": 2, "de": -1}))
