"""Data quality checks that explain dropped rows and detect inconsistencies in the tables."""

from pyspark.sql import DataFrame, SparkSession

from orgatlas.jobs._inputs import read_documents, read_stored_tables
from orgatlas.plans import address_lines, addresses, names, quality
from orgatlas.sources.store import Store
from orgatlas.sources.tables import read_table, read_tables


def feed_file_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each downloaded file before loading, and quarantine those that are not `ok`."""
    files = read_documents(spark, data_dir, "feed_files")
    with Store(spark, output).update() as update:
        validation_results = update.replace(
            "file_verdicts", quality.file_verdicts(files)
        )
        invalid_files = validation_results.where("verdict != 'ok'").select(
            "file_id", "verdict"
        )
        update.replace("file_quarantine", files.join(invalid_files, "file_id"))
    return validation_results


def feed_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate identifiers in the feed and report the conflicts between their records."""
    return quality.find_duplicate_conflicts(
        read_table(spark, data_dir, "participant_feed")
    )


def identifier_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed identifier's length, check digit and presence in the register."""
    feed, units = read_tables(spark, data_dir, "participant_feed", "register_units")
    return quality.validate_identifiers(feed, units)


def address_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report why cleaning discards each response or record. The stored table includes raw bodies."""
    discarded = addresses.get_discarded_records(
        read_table(spark, data_dir, "register_responses")
    )
    return Store(spark, output).write("discarded_records", discarded).drop("raw_body")


def postcode_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored domestic addresses that do not match the official postcode list."""
    return quality.find_postcode_problems(
        *read_tables(spark, data_dir, "stored_addresses", "postcodes")
    )


def outdated_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored addresses that differ from the bulk extract, without any register lookups."""
    stored, units = read_tables(spark, data_dir, "stored_addresses", "register_units")
    return quality.find_outdated_addresses(stored, units)


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between the stored participant and address tables."""
    return quality.find_integrity_issues(*read_stored_tables(spark, data_dir))


def register_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns in register responses to detect schema drift."""
    return quality.profile_columns(read_table(spark, data_dir, "register_responses"))


def register_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find participants whose listed and official names differ, with the edit distance."""
    return names.find_name_mismatches(
        *read_tables(spark, data_dir, "stored_participants", "register_units")
    )


def address_line_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored address line into care-of name, street, number, floor and PO box."""
    stored = read_table(spark, data_dir, "stored_addresses")
    return address_lines.parse_address_lines(stored.select("identifier", "adresse"))
