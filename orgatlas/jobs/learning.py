"""Jobs that train a model and apply it. Organisation numbers divisible by five are held out."""

from pyspark.sql import DataFrame, SparkSession

from orgatlas.models import linkage, predictions, segments
from orgatlas.plans.participants import get_feed_candidates
from orgatlas.sources.tables import read_table, read_tables


def predict_lookup_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a participant is missing from the register, to save lookups."""
    feed, responses = read_tables(
        spark, data_dir, "participant_feed", "register_responses"
    )
    return predictions.predict_lookup_failures(feed, responses)


def predict_lacking_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a register unit with no known flag lacks the capability."""
    units, feed = read_tables(spark, data_dir, "register_units", "participant_feed")
    return predictions.predict_missing_capability(units, feed)


def predict_industry_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing industries from names, so that industry reports cover every unit."""
    return predictions.predict_industries(read_table(spark, data_dir, "register_units"))


def link_unidentified_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link feed records that have a name but no identifier to their register units."""
    return linkage.link_feed_to_units(
        *read_tables(spark, data_dir, "participant_feed", "register_units")
    )


def outreach_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster candidates into segments by size, age, legal form and industry."""
    feed, units = read_tables(spark, data_dir, "participant_feed", "register_units")
    return segments.segment(get_feed_candidates(feed), units)


def outreach_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and typical member profile of each outreach segment."""
    return segments.build_segment_profiles(outreach_segments(spark, data_dir))
