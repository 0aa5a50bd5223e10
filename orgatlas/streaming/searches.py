"""Streaming pipelines over search requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgatlas.functions.numbers import to_number
from orgatlas.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    micros_between,
    period_number,
)
from orgatlas.plans.search import FILTERS, search_by_identifier, is_active, is_filtered
from orgatlas.scratch import checkpoint
from orgatlas.sources.store import Store, Update
from orgatlas.streaming.base import StreamPipeline
from orgatlas.streaming.static import StaticTable
from orgatlas.streaming.tables import EventLog, KeyedTable, StreamTable

SESSION_GAP = 30 * MICROS_PER_MINUTE


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each caller's activity intervals that overlap or are at most `SESSION_GAP` apart."""
    by_start = Window.partitionBy("caller_id").orderBy("started_at", "ended_at")
    last_activity = F.max("ended_at").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("pause", micros_between(last_activity, "started_at"))
        .withColumn(
            "session_no", F.count_if(F.col("pause") > SESSION_GAP).over(by_start)
        )
        .groupBy("caller_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_unfiltered").alias("n_unfiltered"),
        )
        .drop("session_no")
    )


class SearchSessions(StreamPipeline):
    """Groups each known caller's requests into sessions with a 30-minute inactivity gap.

    `n_unfiltered` counts the requests that fetch the whole directory. Requests in the same half
    hour always share a session and are pre-aggregated, so each caller contributes at most 48 rows
    per day to a window partition. A late request can merge sessions that are already stored.
    """

    log = EventLog("requests", ["request_id"], "received_at")
    table = KeyedTable("sessions", ["caller_id", "ended_at"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where("caller_id IS NOT NULL").select(
            "request_id",
            "caller_id",
            "received_at",
            (~is_filtered()).alias("unfiltered"),
        )

    def apply(self, batch: DataFrame, update: Update) -> None:
        new_events = self.log.record(update, batch)
        half_hour = period_number("received_at", SESSION_GAP).alias("half_hour")
        intervals = new_events.rows.groupBy("caller_id", half_hour).agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            F.count("*").alias("n_requests"),
            F.count_if("unfiltered").alias("n_unfiltered"),
        )
        intervals = intervals.drop("half_hour")
        affected_sessions = None
        if new_events.days and self.table.name in update:
            cutoff = F.timestamp_micros(
                F.lit(min(new_events.days) * MICROS_PER_DAY - SESSION_GAP)
            )
            is_recent = F.col("ended_at") >= cutoff
            recent_sessions = self.table.read(update).where(is_recent)
            affected_sessions = checkpoint(
                recent_sessions.join(intervals, "caller_id", "left_semi")
            )
            intervals = intervals.unionByName(affected_sessions)
        self.table.upsert(
            update, _merge_sessions(intervals), withdrawn=affected_sessions
        )

    def result(self) -> DataFrame:
        return self.table.read(self.store.snapshot())


class IdentifierSearches(StreamPipeline):
    """Runs searches by organisation number against a static directory, once per request.

    The first batch stores the directory, and each batch reads only the hash buckets it needs.
    """

    log = EventLog("requests", ["request_id"], "received_at")
    table = StreamTable("answers")

    def __init__(self, store: Store, directory: DataFrame):
        super().__init__(store)
        self.directory = StaticTable("directory", directory)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_active("identifier")).select(
            "request_id", "received_at", *FILTERS
        )

    def apply(self, batch: DataFrame, update: Update) -> None:
        new_requests = self.log.record(update, batch).rows
        keys = new_requests.select(to_number(F.col("identifier")).alias("identifier"))
        self.table.add(
            update,
            search_by_identifier(
                new_requests, self.directory.shelves_for(update, keys)
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read(self.store.snapshot())
