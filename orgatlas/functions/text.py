"""Missing-value handling, text normalization and tokenization."""

from collections.abc import Sequence
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value tokens that pandas recognises by default when reading CSV.
# `NA` is also Namibia's country code; pass a shorter list to keep such addresses.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)


@cache
def _literals(values: tuple[str, ...]) -> tuple[Column, ...]:
    return tuple(F.lit(value) for value in values)


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    return F.when(~text.isin(*_literals(tuple(tokens))), text)


def fold_ascii(text: Column | str) -> Column:
    """Lowercase only the ASCII letters A-Z, so `Ø` stays `Ø`."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs and line breaks into one space, and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]{2,}|[\t\r\n]", " "))


def fold(text: Column | str) -> Column:
    """Lowercase (Unicode-aware) and normalize whitespace, for comparing names and address lines."""
    return normalize_whitespace(F.lower(text))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, combining marks and digits, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]++"), 0)


def char_ngrams(text: Column, size: Column | int) -> Column:
    """Return all character n-grams of length `size` in order, or null if the text is too short."""
    last_start = F.length(text) - size + 1
    ngrams = F.transform(
        F.sequence(F.lit(1), last_start), lambda pos: F.substring(text, pos, size)
    )
    return F.when(last_start >= 1, ngrams)
