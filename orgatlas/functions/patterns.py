"""Wildcard matching: `%` matches zero or more characters, `_` exactly one; the rest is literal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgatlas.functions.text import fold_ascii

# LIKE backtracks once per `%`, so above this limit a malicious pattern could stall a task.
_MAX_LIKE_RUNS = 2


def _like_to_regex(pattern: Column) -> Column:
    """Convert a LIKE pattern to a regex whose atomic groups keep each segment's first match."""
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    body = F.regexp_replace(F.replace(escaped, F.lit("_"), F.lit(".")), "%+", ")(?>.*?")
    return F.concat(F.lit(r"(?s)\A(?>"), body, F.lit(r"\z)"))


def matches(value: Column, pattern: Column | str) -> Column:
    """Return whether the whole value matches the pattern. Case-sensitive; no escape character."""
    if isinstance(pattern, str):
        if pattern.count("%") <= _MAX_LIKE_RUNS:
            return value.like(pattern.replace("\\", "\\\\"))
        pattern = F.lit(pattern)
    # A pattern from a column is compiled for every row, so skip the regex for the common cases.
    stripped = F.btrim(pattern, F.lit("%"))
    has_leading_wildcard = pattern.startswith("%")
    has_trailing_wildcard = pattern.endswith("%")
    return (
        F.when(
            stripped.contains("%") | stripped.contains("_"),
            F.regexp_like(value, _like_to_regex(pattern)),
        )
        .when(has_leading_wildcard & has_trailing_wildcard, value.contains(stripped))
        .when(has_leading_wildcard, value.endswith(stripped))
        .when(has_trailing_wildcard, value.startswith(stripped))
        .otherwise(value == stripped)
    )


def matches_ignoring_ascii_case(value: Column, pattern: Column | str) -> Column:
    """Like `matches`, but `oslo` matches `OSLO`. Unlike `ilike`, `førde` does not match `FØRDE`."""
    return matches(fold_ascii(value), fold_ascii(F.lit(pattern)))
