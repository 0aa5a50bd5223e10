"""Link feed records that have no organisation number to register units by name.

Exact name matches need no model. For the rest, an edit distance join generates candidate official
names, and a classifier selects the best candidate, if any. The classifier is trained on the name
variations in records that do have an organisation number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.text import fold
from orgatlas.models.classifier import is_held_out, fit_and_score, traits
from orgatlas.operators.dedup import first_per_key
from orgatlas.operators.edit_distance import edit_distance_join
from orgatlas.operators.joins import salted_join, with_exists_flag
from orgatlas.plans.participants import deduplicate_feed, drop_null_identifiers
from orgatlas.schemas import LEGAL_FORMS, UNIT_NUMBER
from orgatlas.scratch import checkpoint

MIN_SCORE = 0.5


def link_feed_to_units(
    feed: DataFrame, units: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `matched_unit` for each named feed record that has no identifier or is held out.

    A record's own `identifier` is returned for evaluation and is never used to match it.
    """
    feed = feed.select("line_no", "identifier", "name")
    units = units.selectExpr(f"{UNIT_NUMBER} AS identifier", "navn")
    labelled = deduplicate_feed(drop_null_identifiers(feed)).join(units, "identifier")
    records = checkpoint(
        labelled.unionByName(feed.where("identifier IS NULL"), allowMissingColumns=True)
        .where("name IS NOT NULL")
        .withColumn("learn", F.isnotnull("identifier") & ~is_held_out("identifier"))
    )

    # When units share a name, one not linked to a training record is the more likely match.
    flagged_units = with_exists_flag(
        units.dropna(), records.where("learn"), "identifier", "claimed"
    )
    official_names = flagged_units.selectExpr(
        "navn AS name", "identifier AS unit", "claimed"
    )
    name_lookup = checkpoint(
        first_per_key(official_names, ["name"], ["claimed", "unit"])
    )

    unmatched = records.where("navn IS NOT NULL OR NOT learn").selectExpr(
        "name", "learn", "if(learn, navn, NULL) AS meant"
    )
    unmatched = checkpoint(unmatched.distinct().join(name_lookup, "name", "left_anti"))
    matches = name_lookup.select("name", "unit").union(
        _predict_best_matches(unmatched, name_lookup, min_score)
    )
    return salted_join(
        records.where("NOT learn"), matches, ["name"], ["line_no"], "left"
    ).selectExpr("line_no", "identifier", "unit AS matched_unit")


def _strip_legal_form(name_col: str) -> Column:
    """Strip the legal form suffix from a normalised name, as feeds often add, change or omit it."""
    return F.regexp_replace(name_col, rf"(?: (?:{'|'.join(LEGAL_FORMS)})){{1,2}}\z", "")


def _predict_best_matches(
    unmatched: DataFrame, name_lookup: DataFrame, min_score: float
) -> DataFrame:
    """Return the best `unit` scoring at least `min_score` for each unmatched non-training `name`."""
    unmatched = unmatched.withColumn("listed", fold("name"))
    normalised = name_lookup.select(fold("name").alias("official"), "unit", "claimed")
    targets = first_per_key(normalised, ["official"], ["claimed", "unit"])
    targets = checkpoint(targets.withColumn("target", _strip_legal_form("official")))
    # A short last word may be a misspelled legal form, so also try the name without it.
    variants = F.array(
        _strip_legal_form("listed"), F.regexp_replace("listed", r" \S{1,4}\z", "")
    )
    probes = unmatched.select("listed", F.explode(variants).alias("probe")).distinct()
    candidates = (
        edit_distance_join(probes, "probe", targets, "target")
        .groupBy("listed", "official", "unit", "claimed")
        .agg(F.min("distance").alias("distance"))
        .join(unmatched, "listed")
        .withColumns(
            {
                "label": (F.col("official") == fold("meant")).cast("int"),
                "edits": F.levenshtein("listed", "official"),
            }
        )
    )
    first_words = (F.substring_index(name, " ", 1) for name in ("listed", "official"))
    scored = fit_and_score(
        candidates,
        ["name", "unit", "claimed", "edits"],
        traits(
            distance="distance",
            edits="edits",
            first_word_edits=F.levenshtein(*first_words),
            growth=F.length("listed") - F.length("official"),
            same_letters=F.expr(
                "sort_array(split(listed, '')) = sort_array(split(official, ''))"
            ),
        ),
        {"log_length": F.log1p(F.length("official"))},
    )
    accepted = scored.where(F.col("score") >= min_score).withColumn(
        "doubt", 1 - F.col("score")
    )
    best_matches = first_per_key(
        accepted, ["name"], ["doubt", "edits", "claimed", "unit"]
    )
    return best_matches.select("name", "unit")
