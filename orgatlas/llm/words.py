"""Vectorised tokenization, Unicode classification and hashing for batches of texts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orgatlas.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64


def tokenize_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return binary tokens and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    tokens = token_lists.flatten().view(pa.binary())
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(non_empty),
        lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
    )


def decode_code_points(
    texts: pa.Array, fold_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 texts into code points and per-text offsets. Invalid bytes become U+FFFD."""
    strings = [text.decode(errors="replace") for text in texts.to_pylist()]
    if fold_case:
        strings = [string.casefold() for string in strings]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(string) for string in strings])


def classify_code_points(
    code_points: np.ndarray, *groups: str | tuple[str, ...]
) -> np.ndarray:
    """Return the 1-based index of the first matching group for each code point, or 0 if none.

    Each group is a Unicode category prefix or a tuple of prefixes.
    """
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint8)
    for cp in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(cp))
        lookup[cp] = next(
            (i for i, group in enumerate(groups, 1) if category.startswith(group)), 0
        )
    return lookup.take(code_points)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span in one pass over the values."""
    powers = np.full(len(values), GOLDEN_RATIO_64, np.uint64).cumprod()
    inverses = np.full(
        len(values), pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(powers * values, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each full sliding window of `size` consecutive hashes."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(size):
        combined = combined * GOLDEN_RATIO_64 + hashes[shift : shift + n_windows]
    return mix64(combined)
