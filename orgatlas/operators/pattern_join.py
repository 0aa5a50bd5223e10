"""Join a table of searches to the rows they match, when both tables are large.

Each search yields anchors, index terms that every match must contain: a number, an exact value,
a prefix, a suffix or a substring. Rows are expanded into an inverted index of anchors, and each
search is equi-joined to it on its rarest anchor. Only these candidate pairs are checked against
all filters, within the join task, so no pair is shuffled.
"""

import json
import operator
from collections.abc import Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.numbers import ceil_div
from orgatlas.functions.patterns import matches
from orgatlas.functions.text import fold_ascii, char_ngrams
from orgatlas.operators.joins import BROADCAST_ROWS, bloom_filter_by_keys, salted_join
from orgatlas.operators.ordering import with_row_ids
from orgatlas.parallel import run_concurrently
from orgatlas.scratch import checkpoint, checkpoint_iteration

# Rows are indexed at every anchor length that any search uses, so only a few lengths are allowed.
# They affect the number of candidate pairs, never the result.
_AFFIX_LENGTHS = (1, 2, 3, 4, 6, 8, 12, 16)
_SUBSTRING_LENGTHS = (1, 2, 3, 6)

ROWS_PER_LANE = 1_000


def lowercase_pattern_columns(pattern_cols: Sequence[str]) -> Column:
    """Return a struct of the `pattern_cols` with ASCII letters lowercased."""
    return F.struct(*(fold_ascii(name).alias(name) for name in pattern_cols))


def matches_filters(
    filters: Column,
    lowercased: Column,
    numeric_cols: Sequence[str],
    pattern_cols: Sequence[str],
) -> Column:
    """Return whether a row satisfies every non-null field of the `filters` struct."""
    numeric_conditions = (
        filters[name].isNull() | (F.col(name) == filters[name]) for name in numeric_cols
    )
    # Use `forall`: one predicate per column generates a method too large for the JVM to compile.
    pairs = (
        F.struct(lowercased[n].alias("value"), filters[n].alias("pattern"))
        for n in pattern_cols
    )
    pattern_condition = F.forall(
        F.array(*pairs), lambda p: p.pattern.isNull() | matches(p.value, p.pattern)
    )
    return reduce(operator.and_, [*numeric_conditions, pattern_condition])


def pattern_join(
    searches: DataFrame,
    df: DataFrame,
    numeric_cols: Sequence[str],
    pattern_cols: Sequence[str],
) -> DataFrame:
    """Join each search to the rows in its `scope` that satisfy its `filters`.

    `filters` is a struct with a field for each of the `numeric_cols` and `pattern_cols` of `df`:
    a number to match exactly, an ASCII-lowercased pattern, or null for no filter. `scope` is a
    low-cardinality label on both sides that lets several pairs of tables share one join.
    """
    searches, df = run_concurrently(
        df.sparkSession,
        partial(with_row_ids, searches, "_search"),
        partial(
            with_row_ids,
            df.withColumn("_folded", lowercase_pattern_columns(pattern_cols)),
            "_row",
        ),
    )
    # There are at most scopes x columns x kinds x lengths shapes, regardless of the search count.
    search_anchors, metrics = checkpoint_iteration(
        _build_search_anchors(searches, numeric_cols, pattern_cols),
        shapes=F.to_json(
            F.sort_array(F.collect_set(F.struct("scope", "column", "kind", "size")))
        ),
    )
    postings = _build_postings(df, metrics["shapes"], numeric_cols, pattern_cols)
    # Substrings make up most row anchors but few search anchors, so a dedicated Bloom filter
    # stays selective when there are too many anchors for a single filter.
    substring_postings = bloom_filter_by_keys(
        postings.where("_kind = 'substring'"),
        search_anchors.where("kind = 'substring'"),
        "_anchor",
    )
    postings = (
        postings.where("_kind != 'substring'").union(substring_postings).drop("_kind")
    )
    searches = searches.withColumnRenamed("scope", "_wanted_scope")
    probes, postings = _select_rarest_anchors(
        searches, search_anchors.select("_search", "_anchor"), postings
    )
    is_match = matches_filters(
        F.col("filters"), F.col("_folded"), numeric_cols, pattern_cols
    )
    return (
        probes.join(postings, ["_anchor", "_lane"])
        .where((F.col("scope") == F.col("_wanted_scope")) & is_match)
        .drop("_anchor", "_lane", "_search", "_row", "_folded", "_wanted_scope")
    )


def _select_rarest_anchors(
    searches: DataFrame, search_anchors: DataFrame, postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each search with its rarest anchor, and those anchors' postings, salted by `_lane`.

    A frequent anchor's rows are spread across salts, and its searches are replicated to each salt.
    Postings are computed twice rather than persisted: once to count them and once to filter them.
    """
    anchor_counts, metrics = checkpoint_iteration(
        bloom_filter_by_keys(postings, search_anchors, "_anchor")
        .groupBy("_anchor")
        .count(),
        n_postings=F.zeroifnull(F.sum("count")),
    )
    # At this size, at most BROADCAST_ROWS anchors can need more than one salt.
    rows_per_salt = max(ROWS_PER_LANE, metrics["n_postings"] // BROADCAST_ROWS)
    anchor_counts = anchor_counts.withColumn(
        "_lanes", ceil_div(F.col("count"), rows_per_salt)
    )
    rarest_anchors = checkpoint(
        salted_join(search_anchors, anchor_counts, ["_anchor"], ["_search"], "left")
        .fillna(0)
        .groupBy("_search")
        .agg(
            F.min_by("_anchor", "count").alias("_anchor"),
            F.min("_lanes").alias("_lanes"),
        )
        .where("_lanes > 0")
        .join(searches, "_search")
    )
    hot_anchors = (
        rarest_anchors.where("_lanes > 1").select("_anchor", "_lanes").distinct()
    )
    salted_postings = (
        bloom_filter_by_keys(postings, rarest_anchors, "_anchor")
        .join(F.broadcast(hot_anchors), "_anchor", "left")
        .withColumn("_lane", F.expr("pmod(xxhash64(_row), coalesce(_lanes, 1))"))
    )
    probes = rarest_anchors.withColumn(
        "_lane", F.expr("explode(sequence(0, _lanes - 1))")
    )
    return probes.drop("_lanes"), salted_postings.drop("_lanes")


def _longest_anchor_length(text: Column, lengths: Sequence[int]) -> Column:
    return F.coalesce(*(F.when(F.length(text) >= n, n) for n in reversed(lengths)))


def _build_search_anchors(
    searches: DataFrame, numeric_cols: Sequence[str], pattern_cols: Sequence[str]
) -> DataFrame:
    """Extract each search's anchors. A search with no literal text gets a match-all anchor."""
    map_args = ", ".join(
        f"'{name}', CAST(filters.{name} AS STRING)"
        for name in (*numeric_cols, *pattern_cols)
    )
    filters_with_literals = F.expr(
        f"map_filter(map({map_args}), (name, text) -> text RLIKE '[^%_]')"
    )
    filters_df = searches.select(
        "_search",
        "scope",
        F.explode_outer(filters_with_literals).alias("column", "pattern"),
    ).withColumn("literals", F.split("pattern", "[%_]+"))

    def build_anchor(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("text"))

    def build_substring_anchors(literal: Column) -> Column:
        ngrams = char_ngrams(
            literal, _longest_anchor_length(literal, _SUBSTRING_LENGTHS)
        )
        return F.transform(ngrams, lambda ngram: build_anchor("substring", ngram))

    literals = F.col("literals")
    prefix = F.element_at(literals, 1)
    suffix = F.element_at(literals, -1)
    affixes = F.array(
        build_anchor(
            "prefix", F.left(prefix, _longest_anchor_length(prefix, _AFFIX_LENGTHS))
        ),
        build_anchor(
            "suffix", F.right(suffix, _longest_anchor_length(suffix, _AFFIX_LENGTHS))
        ),
    )
    infixes = F.slice(literals, 2, F.array_size(literals) - 2)
    anchors = (
        F.when(literals.isNull(), F.array(build_anchor("any", F.lit("*"))))
        .when(F.array_size(literals) == 1, F.array(build_anchor("whole", prefix)))
        .otherwise(
            F.concat(affixes, F.flatten(F.transform(infixes, build_substring_anchors)))
        )
    )
    return (
        filters_df.select("_search", "scope", "column", F.inline(anchors))
        .where("text != ''")
        .fillna({"column": ""})
        .withColumn("size", F.expr("if(kind = 'whole', 0, length(text))"))
        .withColumn(
            "_anchor", F.xxhash64(F.xxhash64("scope", "column", "kind"), "text")
        )
        .drop("text")
    )


def _build_postings(
    df: DataFrame, shapes: str, numeric_cols: Sequence[str], pattern_cols: Sequence[str]
) -> DataFrame:
    """Explode each row into one posting per anchor of the given `shapes` (a sorted JSON array)."""
    value_exprs = {name: f"string({name})" for name in numeric_cols}
    value_exprs |= {name: f"_folded.{name}" for name in pattern_cols}
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {value}" for name, value in value_exprs.items()
    )
    by_scope = {
        scope: list(group)
        for scope, group in groupby(json.loads(shapes), itemgetter("scope"))
    }
    schema = "map<string, array<struct<scope: string, column: string, kind: string, size: int>>>"
    scope_shapes = F.try_element_at(
        F.from_json(F.lit(json.dumps(by_scope)), schema), F.col("scope")
    )
    return (
        df.withColumn("_shape", F.explode(scope_shapes))
        .withColumns(
            {
                "_kind": F.col("_shape.kind"),
                "_size": F.col("_shape.size"),
                "_shape_hash": F.xxhash64("scope", "_shape.column", "_shape.kind"),
                "_value": F.expr(f"CASE _shape.column {when_clauses} ELSE '*' END"),
            }
        )
        .withColumn("_last_start", F.expr("length(_value) - _size + 1"))
        .where("_last_start >= 1")
        .selectExpr(
            "*",
            "explode(CASE _kind WHEN 'substring' THEN sequence(1, _last_start)"
            " WHEN 'suffix' THEN array(_last_start) ELSE array(1) END) AS _start",
        )
        .selectExpr(
            "*",
            "if(_kind = 'whole', _value, substring(_value, _start, _size)) AS _text",
        )
        .where("_kind != 'substring' OR instr(_value, _text) = _start")
        .select(
            *df.columns, "_kind", F.xxhash64("_shape_hash", "_text").alias("_anchor")
        )
    )
