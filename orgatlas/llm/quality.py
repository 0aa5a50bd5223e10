"""Text quality classifier trained by positive-unlabelled (PU) learning, with no negative examples.

Trusted texts are the positives. The corpus is a mixture of positives and negatives, so its loss
when labelled negative, minus the positives' contribution, is an unbiased estimate of the negative
risk. That estimate is clamped at zero (Kiryo et al., 2017) to avoid overfitting the trusted texts.
The class prior, the fraction of positives, is estimated following Garg et al. (2021).

Training is full-batch: every Newton step aggregates over the stored features of all texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.llm.arrays import (
    lengths_to_offsets,
    key_change_mask,
    pack_binary_array,
    parent_row_indices,
    find_true_runs,
    unpack_binary_array,
)
from orgatlas.llm.tasks import (
    Batches,
    adaptive_left_join,
    quoted_col,
    store,
    sum_over_partitions,
    make_text_udf,
)
from orgatlas.llm.words import (
    classify_code_points,
    decode_code_points,
    hash_ngrams,
    hash_spans,
)
from orgatlas.parallel import ensure_min_parallelism

# All features except the intercept are ratios from 0 to 1. None depends on a language's vocabulary.
FEATURES = (
    "constant",
    "capital_characters",
    "digit_characters",
    "sentence_punctuation",
    "other_symbols",
    "line_breaks",
    "words_without_letters",
    "words_with_symbols",
    "words_in_capitals",
    "very_long_words",
    "words_said_twice",
    "repeated_word_triples",
)

L2_PENALTY = 3e-4

_INTERCEPT_SCALE = 4.0
_SENTENCE_PUNCTUATION = [ord(mark) for mark in ".,'’-。、，"]
_LONG_WORD_LENGTH = 25

# Smoothing terms added to the denominators, so very short texts do not get extreme ratios.
_PRIOR_WORDS, _PRIOR_CHARACTERS = 2, 12

# Folds of the feature table. Trusted texts are split in two to estimate the prior on held-out data.
_UNLABELLED, _RANKING_HALF, _PRIOR_HALF = range(3)

_SCORE_BINS = 1000
_MAX_STEPS = 40


@dataclass(frozen=True)
class QualityModel:
    """Weights for `FEATURES` and the class prior (the fraction of good text in the corpus)."""

    weights: np.ndarray
    prior: float


def train_quality_model(
    trusted_df: DataFrame,
    unlabelled_df: DataFrame,
    text_col: str = "text",
    prior: float | None = None,
    l2_penalty: float = L2_PENALTY,
) -> QualityModel:
    """Train a model by minimising the non-negative logistic risk. Estimate `prior` if omitted.

    Null and blank texts are ignored, and rows are not deduplicated. If there is no trusted text or
    no unlabelled text, nothing can be learned and the model scores every non-blank text 0.5.
    """
    feature_dfs = (
        ensure_min_parallelism(df).select(*_feature_and_fold_columns(text_col))
        for df in (trusted_df, unlabelled_df)
    )
    return _fit_model(*feature_dfs, prior, l2_penalty)


def train_from_labels(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train as in `train_quality_model`, using documents with `quality` 1 as the trusted set.

    Other labels are ignored. Labels are deduplicated, and null ids never match one. Labels are
    joined to the extracted features to avoid shuffling the text.
    """
    doc_id = quoted_col(id_col).alias("doc_id")
    corpus_df, _ = store(
        ensure_min_parallelism(documents).select(
            doc_id, *_feature_and_fold_columns(text_col)
        )
    )
    positives_df = (
        labels.where("quality = 1")
        .select(doc_id, F.lit(True).alias("is_good"))
        .distinct()
    )
    return _fit_model(
        adaptive_left_join(corpus_df, positives_df, "doc_id").where("is_good"),
        corpus_df,
        None,
        L2_PENALTY,
    )


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability that the untruncated text is good. Null and blank texts score 0."""

    def score(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return pa.array(_sigmoid(features @ model.weights) * (features[:, 0] > 0))

    return make_text_udf(score, "double")(text)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per UTF-8 text. Texts with no words get all zeros."""
    code_points, offsets = decode_code_points(texts, fold_case=False)
    char_class = classify_code_points(code_points, "Lu", ("L", "M"), "N", ("Z", "Cc"))
    is_upper, is_other_letter, is_digit, is_space = (
        char_class == class_id for class_id in (1, 2, 3, 4)
    )
    is_punctuation = np.isin(code_points, _SENTENCE_PUNCTUATION, kind="sort")
    is_symbol = (char_class == 0) & ~is_punctuation
    starts, ends = find_true_runs(~is_space, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    text_idx = parent_row_indices(np.diff(word_offsets))

    def count_per_word(mask: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(mask)
        return prefix_sums[ends] - prefix_sums[starts]

    def compute_ratios(
        mask: np.ndarray, row_offsets: np.ndarray, smoothing: int
    ) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(mask), row_offsets))
        return counts / (np.diff(row_offsets) + smoothing)

    n_upper = count_per_word(is_upper)
    n_other_letters = count_per_word(is_other_letter)
    hashes = hash_spans(code_points, starts, ends) + text_idx.view(np.uint64)
    is_repeated_trigram = text_idx[2:] == text_idx[:-2]
    is_repeated_trigram[np.unique(hash_ngrams(hashes, 3), return_index=True)[1]] = False
    char_masks = (
        is_upper,
        is_digit,
        is_punctuation,
        is_symbol,
        code_points == ord("\n"),
    )
    word_masks = (
        n_upper + n_other_letters == 0,
        count_per_word(is_symbol) > 0,
        (n_upper > 1) & (n_other_letters == 0),
        ends - starts >= _LONG_WORD_LENGTH,
        ~key_change_mask(hashes),
        is_repeated_trigram,
    )
    return np.column_stack(
        [
            _INTERCEPT_SCALE * (np.diff(word_offsets) > 0),
            *(compute_ratios(mask, offsets, _PRIOR_CHARACTERS) for mask in char_masks),
            *(compute_ratios(mask, word_offsets, _PRIOR_WORDS) for mask in word_masks),
        ]
    ).astype(np.float32)


def estimate_prior(trusted_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled texts from two score histograms.

    Above any threshold, the fraction of unlabelled texts is at least the prior times the fraction
    of trusted texts, with near equality once no negatives remain. Uses the threshold with the
    lowest upper confidence bound.
    """
    if not trusted_hist.sum() or not unlabelled_hist.sum():
        return 0.5
    tails = [
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (trusted_hist, unlabelled_hist)
    ]
    trusted_tail, unlabelled_tail = (tail[tails[0] > 0] for tail in tails)
    margin = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (trusted_hist, unlabelled_hist)
    )
    best_idx = np.argmin((unlabelled_tail + margin) / trusted_tail)
    return float(
        np.clip(unlabelled_tail[best_idx] / trusted_tail[best_idx], 0.01, 0.99)
    )


def _feature_and_fold_columns(text_col: str) -> tuple[Column, Column]:
    """Build the packed `features` column and `part`, the fold assignment used for trusted texts."""

    def pack_features(texts: pa.Array) -> pa.Array:
        return pack_binary_array(
            extract_text_features(texts).ravel(),
            len(FEATURES) * np.arange(len(texts) + 1),
        )

    fold = _RANKING_HALF + F.pmod(F.hash(quoted_col(text_col)), 2)
    return make_text_udf(pack_features, "binary")(quoted_col(text_col)).alias(
        "features"
    ), fold.alias("part")


def _fit_model(
    trusted_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float | None,
    l2_penalty: float,
) -> QualityModel:
    features_df, _ = store(
        trusted_df.select("features", "part").union(
            unlabelled_df.select("features", F.lit(_UNLABELLED))
        )
    )
    weights = np.zeros(len(FEATURES))
    if prior is None:
        weights = _minimise_risk(
            features_df.where(F.col("part") != _PRIOR_HALF), 0.5, l2_penalty, weights
        )
        prior = estimate_prior(
            *_score_histograms(features_df, weights)[[_PRIOR_HALF, _UNLABELLED]]
        )
    return QualityModel(_minimise_risk(features_df, prior, l2_penalty, weights), prior)


def _iter_feature_batches(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's feature matrix and fold ids, skipping texts with no words."""
    for batch in batches:
        features = (
            unpack_binary_array(batch["features"])[0]
            .view(np.float32)
            .reshape(-1, len(FEATURES))
        )
        has_words = features[:, 0] > 0
        yield features[has_words].astype(np.float64), batch["part"].to_numpy()[
            has_words
        ]


def _score_histograms(features_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    def compute_histograms(batches: Batches) -> Iterator[np.ndarray]:
        for features, fold in _iter_feature_batches(batches):
            scores = _sigmoid(features @ weights)
            yield np.histogram2d(fold, scores, (3, _SCORE_BINS), [(0, 3), (0, 1)])[0]

    return sum_over_partitions(features_df, (3, _SCORE_BINS), compute_histograms)


def _minimise_risk(
    features_df: DataFrame, prior: float, l2_penalty: float, weights: np.ndarray
) -> np.ndarray:
    """Run damped Newton steps on `pos_risk + max(0, neg_risk)`, the max of two convex functions."""
    best_weights, best_risk = weights, np.inf
    for _ in range(_MAX_STEPS):
        losses = _mean_losses(features_df, weights)
        if losses is None:
            break
        regulariser = np.r_[weights @ weights / 2, weights, np.eye(len(weights)).flat]
        pos_risk = prior * losses[0] + l2_penalty * regulariser
        neg_risk = losses[2] - prior * losses[1]
        risk = pos_risk[0] + max(0, neg_risk[0])
        if risk >= best_risk:
            weights = (weights + best_weights) / 2
            continue
        # The convex combination with the largest minimum gives the step for the max of the two.
        candidates = [
            _newton_step(pos_risk + alpha * neg_risk)
            for alpha in np.linspace(0, 1, 201)
        ]
        predicted_risk, step = max(candidates, key=lambda candidate: candidate[0])
        best_weights = weights
        best_risk = risk
        weights = weights + step
        if risk - predicted_risk < 1e-3:
            break
    return best_weights


def _mean_losses(features_df: DataFrame, weights: np.ndarray) -> np.ndarray | None:
    """Compute mean losses for trusted as positive, trusted as negative and unlabelled as negative.

    Each row holds the value, gradient and flattened Hessian. Returns None if either set is empty.
    """

    def compute_loss_terms(features: np.ndarray, label: int) -> np.ndarray:
        margins = -label * (features @ weights)
        error_probs = _sigmoid(margins)
        hessian = (features.T * error_probs * (1 - error_probs)) @ features
        loss = np.logaddexp(0, margins).sum()
        return np.r_[len(features), loss, -label * error_probs @ features, hessian.flat]

    def aggregate_batches(batches: Batches) -> Iterator[np.ndarray]:
        for features, fold in _iter_feature_batches(batches):
            trusted = features[fold != _UNLABELLED]
            unlabelled = features[fold == _UNLABELLED]
            yield np.array(
                [
                    compute_loss_terms(trusted, 1),
                    compute_loss_terms(trusted, -1),
                    compute_loss_terms(unlabelled, -1),
                ]
            )

    totals = sum_over_partitions(
        features_df, (3, 2 + len(weights) + len(weights) ** 2), aggregate_batches
    )
    return totals[:, 1:] / totals[:, :1] if totals[:, 0].all() else None


def _newton_step(quadratic: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the minimum of a quadratic (value, gradient, Hessian) and the step that reaches it."""
    gradient, hessian = np.split(quadratic[1:], [len(FEATURES)])
    step = -np.linalg.solve(hessian.reshape(len(FEATURES), -1), gradient)
    return quadratic[0] + gradient @ step / 2, step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
