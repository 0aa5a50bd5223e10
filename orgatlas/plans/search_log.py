"""Caller and directory analytics derived from the search request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.encoders import FORMATS
from orgatlas.functions.numbers import floor_div, to_number
from orgatlas.functions.text import fold_ascii
from orgatlas.functions.times import MICROS_PER_SECOND, micros_between
from orgatlas.operators.dedup import first_per_key
from orgatlas.operators.edit_distance import edit_distance_join
from orgatlas.operators.sequences import as_of_join
from orgatlas.plans.lookups import TIME_ORDER, found
from orgatlas.plans.search import FILTERS, NUMERIC_FILTERS, PATTERN_FILTERS, is_active
from orgatlas.scratch import checkpoint

FREQUENT_PERCENT = 1


def _classify_argument_problem(argument: str) -> Column:
    value = F.col(argument)
    if argument in NUMERIC_FILTERS:
        is_number = to_number(value).isNotNull()
        return F.when(~is_active(argument), "ignored").when(~is_number, "not_a_number")
    if argument in PATTERN_FILTERS:
        return F.when(value.contains('"'), "quote")
    return F.when(~fold_ascii(value).isin(*FORMATS), "unknown_encoding")


def find_argument_problems(requests: DataFrame) -> DataFrame:
    """Find ignored or invalid arguments, and patterns with a double quote (possible injection)."""
    checks = [
        F.struct(
            F.lit(name).alias("argument"),
            F.col(name).alias("value"),
            _classify_argument_problem(name).alias("problem"),
        )
        for name in (*FILTERS, "encoding")
    ]
    return (
        requests.select("request_id", F.inline(F.array(*checks)), "caller_id")
        .where("value != '' AND problem IS NOT NULL")
        .distinct()
    )


def find_frequent_terms(
    requests: DataFrame, min_percent: float = FREQUENT_PERCENT
) -> DataFrame:
    """Find the values that make up at least `min_percent` of a filter's uses, ignoring ASCII case.

    Deduplication already shuffles the log, and the subsequent count is partially aggregated within
    each task, so `n_estimated` is simply the exact count.
    """
    filter_values = (
        requests.select("request_id", *FILTERS)
        .distinct()
        .unpivot([], list(FILTERS), "argument", "value")
        .where("value != ''")
    )
    term_counts = filter_values.groupBy(
        "argument", fold_ascii("value").alias("term")
    ).agg(F.count("*").alias("n_estimated"))
    filter_totals = term_counts.groupBy("argument").agg(
        F.sum("n_estimated").alias("n_uses")
    )
    return term_counts.join(F.broadcast(filter_totals), "argument").where(
        F.col("n_estimated") * 100 >= F.col("n_uses") * min_percent
    )


def compute_lookup_freshness(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the latest prior successful lookup and its age for each search by organisation number."""
    identifier_requests = (
        requests.where(is_active("identifier"))
        .select(
            "request_id",
            to_number(F.col("identifier")).alias("identifier"),
            "received_at",
        )
        .where("identifier IS NOT NULL")
        .distinct()
    )
    successful_lookups = found(responses).select("identifier", *TIME_ORDER).distinct()
    return as_of_join(
        identifier_requests, successful_lookups, "identifier", "received_at", TIME_ORDER
    ).select(
        *identifier_requests.columns,
        "match.response_id",
        "match.fetched_at",
        floor_div(
            micros_between("match.fetched_at", "received_at"), MICROS_PER_SECOND
        ).alias("age_seconds"),
    )


def suggest_names(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Suggest the nearest name within edit distance 2, if any, for each unmatched literal name.

    Ties are broken by the lowest identifier.
    """
    normalised_names = directory.where("name IS NOT NULL").select(
        fold_ascii("name").alias("folded"), "identifier", "name"
    )
    unique_names = checkpoint(
        first_per_key(normalised_names, ["folded"], ["identifier"])
    )
    unmatched_terms = checkpoint(
        requests.where(F.col("name").rlike(r"\A[^%_]++\z"))
        .groupBy(fold_ascii("name").alias("term"))
        .agg(F.count_distinct("request_id").alias("n_requests"))
        .join(unique_names, F.col("term") == F.col("folded"), "left_anti")
    )
    candidates = edit_distance_join(
        unmatched_terms.select("term"), "term", unique_names, "folded"
    )
    best_matches = first_per_key(candidates, ["term"], ["distance", "identifier"])
    return unmatched_terms.join(best_matches, "term", "left").select(
        "term", "n_requests", "identifier", "name", "distance"
    )
