import numpy as np
import pytest
from pyspark.sql import functions as F

from orgatlas.llm.language_id import detect_language, train_language_model
from orgatlas.llm.subword_classifier import SubwordTrainingConfig
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)
ROWS = [(generate_text(i, 120, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(240)]
ROWS += [
    (None, "en"),
    ("", "de"),
    ("123", "ru"),
    ("unlabelled", None),
    *[ROWS[0]] * 200,
]


def train_model(spark, rows, partitions=3):
    labelled_df = spark.createDataFrame(rows, "text string, lang string").coalesce(
        partitions
    )
    config = SubwordTrainingConfig(max_passages=600, updates=4000)
    return train_language_model(add_conflicting_columns(labelled_df), settings=config)


def predict_languages(spark, model, texts) -> list:
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    predictions_df = docs_df.select("doc_id", detect_language(F.col("text"), model))
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, ROWS)


def test_classifies_unseen_texts_with_calibrated_scores(spark, model):
    labels = np.array(LANGUAGES * 400)
    texts = [
        generate_text(1000 + i, 1 if i < 900 else 40, lang)
        for i, lang in enumerate(labels)
    ]
    lang, score, rejected = map(np.array, zip(*predict_languages(spark, model, texts)))
    is_correct = lang == labels
    assert is_correct[900:].all() and not rejected[900:].any()
    assert score[:900].mean() == pytest.approx(is_correct[:900].mean(), abs=0.08)
    assert is_correct[~rejected].mean() >= 0.98


def test_unknown_script_is_rejected_but_still_assigned_a_language(spark, model):
    (prediction,) = predict_languages(
        spark, model, ["これは学習していない言語の文です"]
    )
    assert prediction.rejected and prediction.lang in LANGUAGES


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 15_000, 'en')} {generate_text(2, 60_000, 'de')}"
    assert predict_languages(spark, model, [text])[0].lang == "de"


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [text for _, text in generate_edge_case_documents()] + ["12 + ½ = 🙂́", "ß"]
    for text, prediction in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in LANGUAGES and 0 < prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0.0, True)


def test_training_is_independent_of_row_order_and_partitioning(scattered, model):
    assert np.array_equal(
        train_model(scattered, ROWS[::-1], partitions=1).embeddings, model.embeddings
    )


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([("ord", "no")], "no")])
def test_empty_or_minimal_training_data(spark, rows, expected):
    model = train_model(spark, rows)
    assert [
        prediction.lang for prediction in predict_languages(spark, model, ["word"])
    ] == [expected]
    assert predict_languages(spark, model, []) == []
