"""Jobs that update the stored tables incrementally between full refreshes."""

from pyspark.sql import DataFrame, SparkSession

from orgatlas.jobs._inputs import init_live_store, make_response_log_lookup
from orgatlas.pipelines import maintenance
from orgatlas.pipelines.archive import archive_responses
from orgatlas.pipelines.refresh import ADDRESSES_TABLE, PARTICIPANTS_TABLE
from orgatlas.plans import lookups, participants
from orgatlas.sources.store import Store
from orgatlas.sources.tables import read_table, read_tables


def mark_sanitized(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag participants with a stored address as sanitized, so they appear in the directory."""
    store = init_live_store(spark, data_dir, output, PARTICIPANTS_TABLE)
    return maintenance.mark_participants(
        store, read_table(spark, data_dir, "stored_addresses")
    )


def participant_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a download into the stored participants, preserving existing sanitized flags."""
    updates = participants.deduplicate_feed(
        read_table(spark, data_dir, "participant_feed")
    )
    store = init_live_store(spark, data_dir, output, PARTICIPANTS_TABLE)
    return maintenance.upsert_participants(store, updates)


def address_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert and delete stored addresses based on the latest definitive register responses."""
    store = init_live_store(spark, data_dir, output, ADDRESSES_TABLE)
    return maintenance.upsert_addresses(
        store, read_table(spark, data_dir, "register_responses")
    )


def incremental_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up addresses only for candidates that have none, and return the updated directory."""
    store = init_live_store(
        spark, data_dir, output, PARTICIPANTS_TABLE, ADDRESSES_TABLE
    )
    return maintenance.append_missing_addresses(
        store, make_response_log_lookup(spark, data_dir)
    )


def lookup_refresh_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidates due for a lookup: never requested, failed transiently, or over 30 days stale."""
    stored, responses = read_tables(
        spark, data_dir, "stored_participants", "register_responses"
    )
    return lookups.build_refresh_queue(participants.candidates(stored), responses)


def response_log_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the lookup log with deduplicated rows and bodies, and return the restored log."""
    return archive_responses(
        Store(spark, output), read_table(spark, data_dir, "register_responses")
    )
