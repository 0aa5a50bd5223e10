"""Jobs that find organisations related by ownership, merger, address or name."""

from pyspark.sql import DataFrame, SparkSession

from orgatlas.plans import groups, names, participants
from orgatlas.sources.store import Store
from orgatlas.sources.tables import read_table, read_tables


def ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each register unit's ultimate parent, the point of contact for its whole group."""
    return groups.find_ultimate_parents(read_table(spark, data_dir, "register_units"))


def inherited_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a parent's business address for each candidate whose own address is incomplete."""
    feed, units = read_tables(spark, data_dir, "participant_feed", "register_units")
    return groups.find_inherited_addresses(
        participants.get_feed_candidates(feed), units
    )


def group_lacking_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each parent unit's descendants that lack the capability, and sum their employees."""
    stored, units = read_tables(
        spark, data_dir, "stored_participants", "register_units"
    )
    return groups.count_lacking_descendants(participants.candidates(stored), units)


def identifier_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the current identifier of each organisation that has been merged into another."""
    return groups.resolve_successors(read_table(spark, data_dir, "register_responses"))


def address_sharing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster register units into connected components linked by shared addresses."""
    return groups.cluster_by_address(read_table(spark, data_dir, "register_units"))


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find participant pairs with near-identical names, such as sister companies and duplicates."""
    return names.find_similar_names(read_table(spark, data_dir, "stored_participants"))


def name_word_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index of participant name words, sorted to co-locate each word's rows."""
    index = names.build_word_index(read_table(spark, data_dir, "stored_participants"))
    return Store(spark, output).write("name_words", index.orderBy("word", "identifier"))
