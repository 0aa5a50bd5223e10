"""Document-level language identification with rejection of low-confidence predictions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from orgatlas.llm.subword_classifier import (
    SubwordClassifier,
    SubwordTrainingConfig,
    train_classifier,
)
from orgatlas.llm.tasks import quoted_col, make_text_udf

UNDETERMINED = "und"


def train_language_model(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    settings: SubwordTrainingConfig = SubwordTrainingConfig(),
) -> SubwordClassifier:
    """Train a language classifier on the rows that have both a text and a language label.

    The training sample is deduplicated and capped at `settings.max_passages`.
    """
    labelled = documents.select(
        quoted_col(text_col).alias("text"), quoted_col(lang_col).alias("label")
    )
    return train_classifier(labelled, settings)


def detect_language(
    text: Column, model: SubwordClassifier, precision: float = 0.98
) -> Column:
    """Return a struct of the most likely language `lang`, its calibrated `score`, and `rejected`.

    A prediction is rejected if it scores below the threshold that achieves `precision` on held-out
    data. Ties are broken by language name. Texts are never truncated. A text that is null or has
    no letters is rejected as `und` with score 0, as is every text if the model has no classes.
    """
    threshold = rejection_threshold(model, precision)
    labels = pa.array([UNDETERMINED, *model.classes], pa.string())

    def predict_batch(texts: pa.Array) -> pa.Array:
        posteriors, has_letter = model.posteriors(texts)
        scores = np.column_stack(
            [np.zeros(len(texts)), posteriors * has_letter[:, None]]
        )
        max_scores = scores.max(axis=1)
        columns = [
            labels.take(scores.argmax(axis=1)),
            max_scores,
            max_scores < threshold,
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

    return make_text_udf(predict_batch, "lang string, score double, rejected boolean")(
        text
    )


def rejection_threshold(model: SubwordClassifier, precision: float) -> float:
    """Return the lowest score threshold that achieves `precision` on held-out predictions.

    The threshold is capped at `precision`, which is also the fallback if the target is never met.
    It is then floored at 2/3, so an accepted prediction has at least 2:1 odds of being correct.
    """
    scores, is_correct = model.held_out[np.argsort(-model.held_out[:, 0])].T
    meets_precision = np.cumsum(is_correct) >= precision * np.arange(1, len(scores) + 1)
    return max(float(scores[meets_precision].min(initial=precision)), 2 / 3)
