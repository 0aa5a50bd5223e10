"""Outreach reports that identify, locate and prioritize organisations lacking the capability."""

from pyspark.sql import DataFrame, SparkSession

from orgatlas.jobs._inputs import read_directory, read_stored_tables
from orgatlas.plans import reports
from orgatlas.sources.tables import read_table, read_tables


def capability_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count participants by capability and flag value, with and without deduplication."""
    return reports.count_flags(read_table(spark, data_dir, "participant_feed"))


def lacking_share_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share lacking the capability over a cube of provider, legal form and industry."""
    feed, units = read_tables(spark, data_dir, "participant_feed", "register_units")
    return reports.compute_lacking_shares(feed, units)


def directory_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directory entries by country, town and postcode, with subtotals."""
    return reports.rollup_by_geography(read_directory(spark, data_dir))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by several organisations, which may indicate a common accountant."""
    return reports.find_shared_addresses(read_directory(spark, data_dir))


def top_employers_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory's ten largest employers in each county."""
    units, postcodes = read_tables(spark, data_dir, "register_units", "postcodes")
    return reports.rank_top_employers(
        *read_stored_tables(spark, data_dir), units, postcodes
    )


def stratified_directory_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted 10% survey sample of organisations, stratified by town."""
    return reports.sample_by_town(*read_stored_tables(spark, data_dir))
