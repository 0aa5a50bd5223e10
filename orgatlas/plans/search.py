"""Search the directory with seven optional filters, combined with AND.

`postnummer` and `identifier` are compared numerically. An argument of invalid length is ignored,
and a non-numeric argument of valid length rejects the entire search. The other five are full-match
patterns, case-insensitive for ASCII letters. Arguments are always treated as data, never as SQL.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orgatlas.functions.numbers import to_number
from orgatlas.functions.patterns import matches
from orgatlas.functions.text import fold_ascii
from orgatlas.operators.joins import split_by_keys, salted_join
from orgatlas.operators.pattern_join import (
    lowercase_pattern_columns,
    matches_filters,
    pattern_join,
)
from orgatlas.parallel import get_shuffle_partitions
from orgatlas.schemas import DIRECTORY_COLUMNS
from orgatlas.scratch import checkpoint_iteration

# The (min, max) argument length for which each numeric filter is active.
NUMERIC_FILTER_LENGTHS = {"postnummer": (1, 4), "identifier": (9, 9)}
NUMERIC_FILTERS = tuple(NUMERIC_FILTER_LENGTHS)
PATTERN_FILTERS = ("name", "adresse", "poststed", "land", "landkode")
FILTERS = (*NUMERIC_FILTERS, *PATTERN_FILTERS)

# Maximum number of searches to inline as predicates in a single scan. Larger batches use a join.
MAX_INLINE_SEARCHES = 100

_NOTHING, _LENGTH, _VALUE = "-nv"


class RejectedSearchError(ValueError):
    """Raised when a numeric filter has a valid length but is not a number."""


def is_active(name: str) -> Column:
    """Return whether the argument in column `name` is applied as a filter. Never null."""
    if name in NUMERIC_FILTER_LENGTHS:
        return F.coalesce(F.length(name), F.lit(0)).between(
            *NUMERIC_FILTER_LENGTHS[name]
        )
    return F.coalesce(name, F.lit("")) != ""


def is_filtered() -> Column:
    """Return whether a search has any active filter. An unfiltered search returns every row."""
    return reduce(operator.or_, map(is_active, FILTERS))


def is_rejected() -> Column:
    """Return whether a search has an active numeric filter that is not a number. Never null."""
    return reduce(
        operator.or_,
        (is_active(name) & to_number(F.col(name)).isNull() for name in NUMERIC_FILTERS),
    )


def parse_search_filters(searches: DataFrame) -> DataFrame:
    """Replace the argument columns with a `rejected` flag and a struct of normalised `filters`.

    A filter is null if it is inactive or its column is missing, so equivalent searches have
    equal structs.
    """
    missing_columns = {
        name: F.lit("") for name in FILTERS if name not in searches.columns
    }
    searches = searches.withColumns(missing_columns)
    values = {name: to_number(F.col(name)) for name in NUMERIC_FILTERS}
    values |= {name: fold_ascii(name) for name in PATTERN_FILTERS}
    filters = F.struct(
        *(F.when(is_active(name), values[name]).alias(name) for name in FILTERS)
    )
    return searches.withColumns({"filters": filters, "rejected": is_rejected()}).drop(
        *FILTERS
    )


def _build_predicate(filters: Row, lowercased: Column) -> Column:
    """Build the predicate for one search's `filters`, using literals to allow predicate pushdown."""
    predicates = [
        (
            F.col(name) == value
            if name in NUMERIC_FILTERS
            else matches(lowercased[name], value)
        )
        for name, value in filters.asDict().items()
        if value is not None
    ]
    return reduce(operator.and_, predicates) if predicates else F.lit(True)


def search(directory: DataFrame, **arguments: str | None) -> DataFrame:
    """Run one search, such as `search(directory, poststed="oslo", name="% as")`."""
    unknown_filters = set(arguments) - set(FILTERS)
    if unknown_filters:
        raise TypeError(f"unknown search filters: {sorted(unknown_filters)}")
    arguments_df = directory.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(arguments.get(name)).cast("string").alias(name) for name in FILTERS)
    )
    request = parse_search_filters(arguments_df).first()
    if request.rejected:
        numeric_arguments = {
            name: arguments[name] for name in NUMERIC_FILTERS if arguments.get(name)
        }
        raise RejectedSearchError(f"expected digits in {numeric_arguments}")
    return directory.where(
        _build_predicate(request.filters, lowercase_pattern_columns(PATTERN_FILTERS))
    )


def run_searches(
    searches: DataFrame, directory: DataFrame, max_inline: int = MAX_INLINE_SEARCHES
) -> DataFrame:
    """Return the matching directory rows for each `search_id`, skipping rejected searches."""
    accepted = (
        parse_search_filters(searches)
        .where("NOT rejected")
        .select("search_id", "filters")
    )
    search_rows = accepted.take(max_inline + 1)
    if not 0 < len(search_rows) <= max_inline:
        scoped = (df.withColumn("scope", F.lit("all")) for df in (accepted, directory))
        return pattern_join(*scoped, NUMERIC_FILTERS, PATTERN_FILTERS).select(
            "search_id", *DIRECTORY_COLUMNS
        )
    predicates = [_build_predicate(row.filters, F.col("folded")) for row in search_rows]
    matched_ids = F.array(
        *(
            F.when(predicate, row.search_id)
            for predicate, row in zip(predicates, search_rows)
        )
    )
    return (
        directory.withColumn("folded", lowercase_pattern_columns(PATTERN_FILTERS))
        # Filter explicitly for pushdown: the optimizer cannot push down predicates inside the array.
        .where(reduce(operator.or_, predicates))
        .select(
            F.explode(matched_ids.cast("array<bigint>")).alias("search_id"),
            *DIRECTORY_COLUMNS,
        )
        .where("search_id IS NOT NULL")
    )


def count_matches(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the number of matching directory rows and their lowest identifier for each request.

    Each distinct set of filters is evaluated once, against the directory pre-aggregated on the
    columns it uses. A broad search therefore joins a few aggregate rows instead of every match.
    """
    deduplicated = requests.select("request_id", *FILTERS).distinct()
    requests, metrics = checkpoint_iteration(
        parse_search_filters(deduplicated), n_requests=F.count("*")
    )
    searches, targets = aggregate_by_scope(requests.where("NOT rejected"), directory)
    match_counts = (
        pattern_join(searches, targets, NUMERIC_FILTERS, PATTERN_FILTERS)
        .groupBy("filters")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("min_identifier").alias("min_identifier"),
        )
    )
    # Salting shuffles the filters three more times, so only salt the hot keys that could cause skew.
    requests_per_task = metrics["n_requests"] / get_shuffle_partitions(
        requests.sparkSession
    )
    hot_keys = searches.where(F.col("n_requests") > requests_per_task / 4)
    skewed, non_skewed = split_by_keys(requests, hot_keys, "filters")
    skewed_results = salted_join(
        skewed, match_counts, ["filters"], ["request_id"], "left"
    )
    return skewed_results.unionByName(
        non_skewed.join(match_counts, "filters", "left")
    ).selectExpr(
        "request_id",
        "rejected",
        "if(rejected, NULL, coalesce(n_rows, 0)) AS n_rows",
        "if(rejected, NULL, min_identifier) AS min_identifier",
    )


def aggregate_by_scope(
    searches: DataFrame, directory: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct `filters` with `n_requests` and `scope`, and directory counts by scope.

    A scope encodes what each filter needs from its column: nothing, the value, or only the length
    for a wildcard-only pattern. Searches by identifier, or by name or street plus another filter,
    are already highly selective, so they share a single scope that retains all values.
    """
    filters = F.col("filters")
    scope_codes = {
        name: F.when(filters[name].isNull(), _NOTHING)
        .when(filters[name].cast("string").rlike("[^%_]"), _VALUE)
        .otherwise(_LENGTH)
        for name in FILTERS
    }
    n_active = sum(filters[name].isNotNull().cast("int") for name in FILTERS)
    has_text_filter = (scope_codes["name"] == _VALUE) | (
        scope_codes["adresse"] == _VALUE
    )
    is_selective = (scope_codes["identifier"] == _VALUE) | has_text_filter & (
        n_active > 1
    )
    scope = F.when(is_selective, _VALUE * len(FILTERS)).otherwise(
        F.concat(*scope_codes.values())
    )
    wildcard_lengths = (
        F.when(scope_codes[name] == _LENGTH, F.length(filters[name]))
        for name in PATTERN_FILTERS
    )
    filter_counts = searches.groupBy("filters").agg(F.count("*").alias("n_requests"))
    searches, metrics = checkpoint_iteration(
        filter_counts.withColumn("scope", scope),
        scopes=F.array_join(F.collect_set("scope"), " "),
        longest=F.zeroifnull(F.max(F.greatest(*wildcard_lengths))),
    )

    def build_group_key(position: int, name: str) -> Column:
        scope_code = F.substring("scope", position, 1)
        value = F.col(name)
        if name in PATTERN_FILTERS:
            # Cap the length: a wildcard-only pattern cannot distinguish values longer than itself.
            placeholder = F.left(
                F.repeat(F.lit(" "), F.length(name)), F.lit(metrics["longest"] + 1)
            )
            value = F.when(scope_code == _LENGTH, placeholder).otherwise(value)
        return F.when(scope_code != _NOTHING, value).alias(name)

    scopes = F.explode(F.lit(metrics["scopes"].split()).cast("array<string>"))
    group_keys = (
        build_group_key(position, name) for position, name in enumerate(FILTERS, 1)
    )
    return searches, directory.withColumn("scope", scopes).groupBy(
        "scope", *group_keys
    ).agg(F.count("*").alias("n_rows"), F.min("identifier").alias("min_identifier"))


def search_by_identifier(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Return results for the distinct, non-rejected requests that search by organisation number.

    An unmatched request yields one row with `found` set to false and the requested number.
    """
    identifier_requests = (
        parse_search_filters(requests.select("request_id", *FILTERS))
        .where("filters.identifier IS NOT NULL AND NOT rejected")
        .withColumn("wanted", F.col("filters.identifier"))
    )
    targets = directory.withColumn("wanted", F.col("identifier"))
    condition = matches_filters(
        F.col("filters"),
        lowercase_pattern_columns(PATTERN_FILTERS),
        NUMERIC_FILTERS,
        PATTERN_FILTERS,
    )
    _, *detail_columns = DIRECTORY_COLUMNS
    return salted_join(
        identifier_requests, targets, ["wanted"], ["request_id"], "left", condition
    ).selectExpr(
        "request_id",
        "identifier IS NOT NULL AS found",
        "wanted AS identifier",
        *detail_columns,
    )
