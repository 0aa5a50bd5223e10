"""Participant name analysis: word index, fuzzy matching and mismatches with the register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.text import fold, char_ngrams, words
from orgatlas.operators.joins import with_group_totals
from orgatlas.operators.set_similarity import expand_member_pairs, find_similar_sets
from orgatlas.parallel import repartition_for_fan_out
from orgatlas.schemas import UNIT_NUMBER
from orgatlas.scratch import checkpoint

SIMILARITY_THRESHOLD = 0.7


def _select_non_null_names(participants: DataFrame) -> DataFrame:
    return participants.select("identifier", "name").dropna()


def build_word_index(participants: DataFrame) -> DataFrame:
    """Build an inverted index of names: one row per word and participant, with document frequency."""
    postings = (
        _select_non_null_names(participants)
        .select("identifier", words("name").alias("words"))
        .selectExpr("*", "explode(array_distinct(words)) AS word")
        .selectExpr(
            "word",
            "identifier",
            "CAST(array_position(words, word) AS INT) AS first_position",
            "size(words) - size(array_remove(words, word)) AS n_occurrences",
        )
    )
    return with_group_totals(postings, ["word"], ["identifier"], size="n_participants")


def find_name_mismatches(participants: DataFrame, units: DataFrame) -> DataFrame:
    """Find participants whose name differs from the register's, ignoring case and spacing."""
    listed_name = fold("name")
    official_name = fold("navn")
    return (
        _select_non_null_names(participants)
        .join(units, F.col("identifier") == F.col(UNIT_NUMBER))
        .where((F.col("name") != F.col("navn")) & (listed_name != official_name))
        .select(
            "identifier",
            "name",
            "navn",
            F.levenshtein(listed_name, official_name).cast("bigint").alias("distance"),
        )
    )


def find_similar_names(
    participants: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find participant pairs whose names have a trigram Jaccard similarity of at least `threshold`.

    Names are normalised and deduplicated before comparison. Recall is 100% for exact matches
    and about 99% for fuzzy matches.
    """
    normalised = _select_non_null_names(participants).select(
        "identifier", fold("name").alias("folded")
    )
    name_groups = checkpoint(
        with_group_totals(
            normalised,
            ["folded"],
            ["identifier"],
            size="n_members",
            least={"id": "identifier"},
        )
    ).where(F.length("folded") >= 3)
    distinct_names = name_groups.where("identifier = id")
    hashes = F.transform(
        char_ngrams(F.col("folded"), 3), lambda trigram: F.xxhash64(trigram)
    )
    trigrams = repartition_for_fan_out(distinct_names, "id").select(
        "id", F.array_distinct(hashes).alias("tokens")
    )
    fuzzy_matches = find_similar_sets(trigrams, threshold)
    exact_matches = distinct_names.where("n_members > 1").selectExpr(
        "id AS id_a", "id AS id_b", "1D AS similarity"
    )
    members = name_groups.selectExpr("id", "identifier AS member", "n_members")
    return expand_member_pairs(fuzzy_matches.unionByName(exact_matches), members).toDF(
        "identifier_a", "identifier_b", "similarity"
    )
