"""Jobs that replay archived tables through each streaming pipeline and return its output table.

To run a pipeline on live data, build it on a persistent store and call its `start` method.
"""

from pyspark.sql import DataFrame, SparkSession

from orgatlas.jobs._inputs import read_directory
from orgatlas.sources.store import Store
from orgatlas.sources.tables import read_table
from orgatlas.streaming.lookups import (
    ChangeLookupMatch,
    DirectoryEnrichment,
    FailureAlerts,
    LookupHealth,
)
from orgatlas.streaming.participants import FeedIngest, ParticipantChanges
from orgatlas.streaming.replay import FeedLandingZone, LandingZone, replay
from orgatlas.streaming.searches import IdentifierSearches, SearchSessions


def _changes_inbox(spark: SparkSession, data_dir: str) -> LandingZone:
    return LandingZone(read_table(spark, data_dir, "participant_changes"), "landed_at")


def _responses_inbox(
    spark: SparkSession, data_dir: str, bodies: bool = False
) -> LandingZone:
    responses = read_table(spark, data_dir, "register_responses")
    return LandingZone(responses if bodies else responses.drop("body"), "response_id")


def _requests_inbox(spark: SparkSession, data_dir: str) -> LandingZone:
    return LandingZone(read_table(spark, data_dir, "search_requests"), "request_id")


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed files into a deduplicated participant table as they arrive."""
    landing_zone = FeedLandingZone(
        read_table(spark, data_dir, "feed_files"), "landed_at"
    )
    return replay(FeedIngest(Store(spark)), landing_zone)


def stream_participant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a change stream, including late and duplicate events, to the stored participants."""
    stored_participants = read_table(spark, data_dir, "stored_participants")
    return replay(
        ParticipantChanges(Store(spark), stored_participants),
        _changes_inbox(spark, data_dir),
    )


def stream_directory_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the address report as register responses arrive."""
    pipeline = DirectoryEnrichment(
        Store(spark), read_table(spark, data_dir, "stored_participants")
    )
    return replay(pipeline, _responses_inbox(spark, data_dir, bodies=True))


def stream_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the register's failure rate over a one-hour window sliding every 15 minutes."""
    return replay(LookupHealth(Store(spark)), _responses_inbox(spark, data_dir))


def stream_change_lookup_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each missing-capability event to the lookup that followed within a day, if any."""
    landing_zones = _changes_inbox(spark, data_dir), _responses_inbox(spark, data_dir)
    return replay(
        ChangeLookupMatch(Store(spark)),
        *landing_zones,
        combine=ChangeLookupMatch.events
    )


def stream_lookup_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on three consecutive lookup failures per organisation and record when alerts close."""
    return replay(FailureAlerts(Store(spark)), _responses_inbox(spark, data_dir))


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize search requests by caller to identify who downloads the full directory."""
    return replay(SearchSessions(Store(spark)), _requests_inbox(spark, data_dir))


def stream_identifier_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one directory result for each incoming search by organisation number."""
    pipeline = IdentifierSearches(Store(spark), read_directory(spark, data_dir))
    return replay(pipeline, _requests_inbox(spark, data_dir))
