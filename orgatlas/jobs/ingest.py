"""Jobs that ingest participant lists and register responses into tables."""

from pyspark.sql import DataFrame, SparkSession

from orgatlas.jobs._inputs import land_and_read_feed, read_documents, make_replay_client
from orgatlas.pipelines.maintenance import load_addresses
from orgatlas.pipelines.refresh import load_feed_files
from orgatlas.plans import addresses, lookups, participants
from orgatlas.sources.register import RegisterClient, land_answers
from orgatlas.sources.store import Store
from orgatlas.sources.tables import read_table


def feed_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded files into typed records, aligned by header name, with source metadata."""
    return participants.scan_records(land_and_read_feed(spark, data_dir))


def participant_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the downloaded files into a new participant table, quarantining invalid data."""
    return load_feed_files(Store(spark, output), land_and_read_feed(spark, data_dir))


def feed_dedup_sorted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the deduplicated participant list as files sorted by identifier."""
    sorted_participants = participants.build_sorted_list(
        read_table(spark, data_dir, "participant_feed")
    )
    return Store(spark, output).write("participant_list", sorted_participants)


def feed_download_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find participants added, removed or changed between the previous and current downloads."""
    previous = participants.deduplicate_feed(
        read_table(spark, data_dir, "participant_feed")
    )
    records = participants.validate_feed_records(
        read_documents(spark, data_dir, "feed_files")
    )
    return participants.compare_downloads(
        previous, participants.deduplicate_valid_records(records)
    )


def register_fetch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    client: RegisterClient | None = None,
) -> DataFrame:
    """Fetch every candidate from the register and store the responses.

    Rerunning with the same `output` requests only keys with no stored response. If `client` is
    omitted, the latest logged responses are replayed instead of calling the register.
    """
    keys = participants.get_feed_candidates(
        read_table(spark, data_dir, "participant_feed")
    )
    return land_answers(
        Store(spark, output), client or make_replay_client(spark, data_dir), keys
    )


def address_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the complete addresses from each identifier's latest response into a new table."""
    latest_responses = lookups.get_latest_responses(
        read_table(spark, data_dir, "register_responses")
    )
    return load_addresses(Store(spark, output), latest_responses)


def register_record_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all successful response records into one wide table of strings, merging schemas."""
    return addresses.union_response_records(
        read_documents(spark, data_dir, "register_responses")
    )
