"""A fastText-style classifier: averaged hashed subword embeddings with a linear softmax layer.

The model follows Joulin et al. (2017). It is trained on a bounded sample of labelled passages,
then applied to full texts on the executors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.llm.arrays import lengths_to_offsets
from orgatlas.llm.words import classify_code_points, decode_code_points

MAX_CLASSES = 1024

_MAX_SUBWORD_LENGTH = 4
_PASSAGE_CHARS = 200
_BLOCK_CHARS = 1 << 15
_BUCKET_BITS = 17

# Every Nth passage is held out from training for calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class SubwordTrainingConfig:
    """Training hyperparameters for the classifier.

    `max_passages` caps the sample size. Passages have up to 200 characters, are balanced across
    classes and are sampled from any part of the labelled texts.
    """

    max_passages: int = 16_000
    dimensions: int = 16
    updates: int = 30_000
    learning_rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model. `held_out` has one row per calibration text: (confidence, 1 if correct).

    Logits are scaled by `sharpness * n / (n + half_length)` for a text of n subwords, so that
    probabilities are also well calibrated for short texts.
    """

    classes: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0
    held_out: np.ndarray | None = None

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return class probabilities (uniform for texts without letters) and a has-letter mask."""
        stream, offsets, has_letter = to_letter_stream(texts)
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts = np.zeros(len(texts))
        for text_idx, buckets in iter_subword_buckets(stream, offsets):
            sums[text_idx] += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, 0
            )
            counts[text_idx] += np.count_nonzero(buckets)
        return self.calibrated(sums, counts * has_letter), has_letter

    def calibrated(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute calibrated probabilities from per-text embedding sums and subword counts."""
        scale = self.sharpness * (counts > 0) / (counts + self.half_length)
        return _softmax(sums @ self.output * scale[:, None])


def train_classifier(
    labelled: DataFrame, config: SubwordTrainingConfig = SubwordTrainingConfig()
) -> SubwordClassifier:
    """Fit and calibrate a model on `labelled` (text, label).

    Rows with a null label or no text are ignored. If no rows remain, the model has no classes.
    """
    sample = _sample_passages(labelled, config)
    texts = sample["passage"].combine_chunks()
    labels = sample["label"].to_pylist()
    return fit_classifier(texts, labels, config)


def fit_classifier(
    texts: pa.Array, labels: Sequence[str], config: SubwordTrainingConfig
) -> SubwordClassifier:
    """Fit and calibrate a model on short UTF-8 texts that are already in random order."""
    rng = np.random.default_rng(config.seed)
    classes, targets = np.unique(np.array(labels, object), return_inverse=True)
    chunks = iter_subword_buckets(*to_letter_stream(texts)[:2])
    examples = [
        (buckets[buckets > 0], targets[idx]) for idx, buckets in chunks if buckets.any()
    ]
    held_out = examples[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
    del examples[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
    # Zero-initialize the embeddings so that subwords unseen in training favour no class.
    embeddings = np.zeros((1 + (1 << _BUCKET_BITS), config.dimensions), np.float32)
    output = rng.normal(0, 1, (config.dimensions, len(classes))).astype(np.float32)
    if examples:
        _run_sgd(embeddings, output, examples, config, rng)
    if len(classes) < config.dimensions:
        # Precompute the projection: same logits, smaller table, several times faster lookups.
        embeddings = embeddings @ output
        output = np.eye(len(classes))
    model = SubwordClassifier(
        classes.tolist(), embeddings, output, held_out=np.empty((0, 2))
    )
    return _calibrate(model, held_out, rng) if held_out else model


def to_letter_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as zero-delimited, case-folded code points, zeroing all but letters and marks.

    Also returns the text offsets and a mask of the texts that contain a letter.
    """
    code_points, offsets = decode_code_points(texts, fold_case=True)
    categories = classify_code_points(code_points, "L", "M")
    has_letter = np.diff(lengths_to_offsets(categories == 1)[offsets]) > 0
    stream = np.insert(code_points * (categories > 0), offsets[:-1], 0)
    padding = np.zeros(_MAX_SUBWORD_LENGTH, stream.dtype)
    return np.append(stream, padding), offsets + np.arange(len(offsets)), has_letter


def iter_subword_buckets(
    stream: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (text index, character n-gram hash buckets), splitting long texts into chunks.

    An n-gram stays within one word, but may include its boundaries. Bucket 0 means no n-gram.
    """
    for start in range(0, offsets[-1], _BLOCK_CHARS):
        size = min(_BLOCK_CHARS, offsets[-1] - start)
        block = stream[start : start + size + _MAX_SUBWORD_LENGTH]
        in_word = block > 0
        buckets = np.empty((size, _MAX_SUBWORD_LENGTH), np.intp)
        hashes = np.zeros(size, np.uint32)
        valid = in_word[:size]
        for shift in range(_MAX_SUBWORD_LENGTH):
            hashes = (
                hashes ^ (hashes >> 15) ^ block[shift : shift + size]
            ) * 0x9E3779B1 + 1
            if shift == 1:
                valid = valid | in_word[1 : 1 + size]
            elif shift > 1:
                valid = valid & in_word[shift - 1 : shift - 1 + size]
            buckets[:, shift] = ((hashes >> (32 - _BUCKET_BITS)) + 1) * valid
        first, stop = np.searchsorted(offsets, [start + 1, start + size])
        split_points = [0, *(offsets[first:stop] - start).tolist(), size]
        for text_idx, (a, b) in enumerate(pairwise(split_points), first - 1):
            yield text_idx, buckets[a:b].ravel()


def _sample_passages(labelled: DataFrame, config: SubwordTrainingConfig) -> pa.Table:
    """Draw a roughly class-balanced passage sample, independent of row order and partitioning."""
    texts = labelled.selectExpr("CAST(label AS string) AS label", "text").dropna()
    texts = texts.withColumn("n_passages", F.ceil(F.length("text") / _PASSAGE_CHARS))
    totals = texts.groupBy("label").sum("n_passages").limit(MAX_CLASSES + 1).collect()
    if len(totals) > MAX_CLASSES:
        raise ValueError(f"a classifier has at most {MAX_CLASSES} classes")
    fractions = [
        config.max_passages / len(totals) / max(total, 1) for _, total in totals
    ]
    fraction = F.map_from_arrays(
        F.lit([label for label, _ in totals]).cast("array<string>"),
        F.lit(fractions).cast("array<double>"),
    )[F.col("label")]
    numbered = (
        texts.where("text != ''")
        .select(
            "*",
            F.xxhash64(F.lit(config.seed), "text").alias("text_hash"),
            fraction.alias("chance"),
        )
        .withColumn("no", F.explode(F.expr("sequence(0, n_passages - 1)")))
    )
    candidates = numbered.withColumn(
        "draw", F.pmod(F.xxhash64("text_hash", "no"), 1 << 53) / (1 << 53)
    )
    passage = F.substring(
        "text", (F.col("no") * _PASSAGE_CHARS + 1).cast("int"), _PASSAGE_CHARS
    )
    sampled = candidates.where("draw < chance").select(
        "draw", "label", passage.cast("binary").alias("passage")
    )
    shuffled = sampled.distinct().orderBy(F.xxhash64("draw"), "label", "passage")
    return shuffled.limit(config.max_passages).toArrow()


def _run_sgd(
    embeddings: np.ndarray,
    output: np.ndarray,
    examples: list[tuple[np.ndarray, int]],
    config: SubwordTrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Update the weights in place with per-example SGD, decaying the learning rate to zero."""
    bags = []
    for buckets, target in examples:
        distinct, counts = np.unique(buckets, return_counts=True)
        bags.append((distinct, (counts / len(buckets)).astype(np.float32), target))
    order = rng.permutation(
        np.resize(np.arange(len(bags)), max(config.updates, len(bags)))
    )
    learning_rates = np.linspace(config.learning_rate, 0, len(order), endpoint=False)
    for idx, lr in zip(order.tolist(), learning_rates.tolist()):
        buckets, weights, target = bags[idx]
        vectors = embeddings.take(buckets, 0)
        mean = weights @ vectors
        error = _softmax(mean @ output)
        error[target] -= 1
        if error[target] < -1e-3:
            # Normalize so that the mean embedding's step size is independent of the subword count.
            embeddings[buckets] = vectors - np.outer(
                weights * lr / (weights @ weights), output @ error
            )
            output -= np.outer(mean * lr / (1 + mean @ mean), error)


def _calibrate(
    model: SubwordClassifier,
    examples: list[tuple[np.ndarray, int]],
    rng: np.random.Generator,
) -> SubwordClassifier:
    """Grid-search the logit scaling to maximize likelihood on random-length held-out prefixes."""
    prefixes = [
        buckets[: int(len(buckets) ** rng.uniform(0.4, 1.2))] for buckets, _ in examples
    ]
    sums = np.array(
        [model.embeddings.take(prefix, 0).sum(axis=0) for prefix in prefixes],
        np.float64,
    )
    counts = np.array([len(prefix) for prefix in prefixes])
    one_hot = np.eye(len(model.classes))[[target for _, target in examples]]
    # Smooth the targets, as in Platt scaling, to avoid overconfidence on small samples.
    smoothed = (one_hot * len(one_hot) + 1) / (len(one_hot) + len(model.classes))
    grid = product(np.geomspace(1 / 64, 16, 31), np.geomspace(1, 1024, 6))
    best = max(
        (
            replace(model, sharpness=sharpness, half_length=half_length)
            for sharpness, half_length in grid
        ),
        key=lambda candidate: (
            smoothed * np.log(candidate.calibrated(sums, counts) + 1e-9)
        ).sum(),
    )
    posteriors = best.calibrated(sums, counts)
    is_correct = posteriors.argmax(axis=1) == one_hot.argmax(axis=1)
    return replace(best, held_out=np.column_stack([posteriors.max(axis=1), is_correct]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
