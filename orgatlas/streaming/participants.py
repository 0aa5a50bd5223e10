"""Streaming pipelines that maintain the participant table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.csv_text import Dialect
from orgatlas.operators.columns import union_by_name
from orgatlas.operators.dedup import last_per_key
from orgatlas.parallel import run_concurrently
from orgatlas.plans.history import CHANGE_ORDER, is_removal
from orgatlas.plans.participants import (
    FILE_ORDER,
    drop_null_identifiers,
    validate_feed_records,
)
from orgatlas.schemas import FLAG, UNMARKED
from orgatlas.scratch import checkpoint
from orgatlas.session import small_file_defaults
from orgatlas.sources.feed import build_feed_documents
from orgatlas.sources.store import Store, Update
from orgatlas.streaming.base import StreamPipeline
from orgatlas.streaming.tables import StreamTable

QUARANTINE_TABLE = StreamTable("quarantine")


def _keep_first_records(rows: DataFrame) -> DataFrame:
    sort_key = F.struct(*FILE_ORDER)
    first_values = (
        F.min_by(name, sort_key).alias(name) for name in (*FILE_ORDER, "name", FLAG)
    )
    return rows.groupBy("identifier").agg(
        *first_values, F.sum("n_records").alias("n_records")
    )


class FeedIngest(StreamPipeline):
    """Ingests feed files from `stream_lines` into one row per identifier, with its record count.

    Deduplication keeps the first record in download order, even if its file arrives last.
    Unreadable files and records without a valid identifier are quarantined.
    """

    table = StreamTable("participants", _keep_first_records)

    def __init__(self, store: Store, dialect: Dialect = Dialect()):
        super().__init__(store)
        self.dialect = dialect

    def catch_up(self, stream: DataFrame) -> None:
        with small_file_defaults(stream.sparkSession):
            super().catch_up(stream)

    def apply(self, batch: DataFrame, update: Update) -> None:
        records = checkpoint(
            validate_feed_records(
                build_feed_documents(batch, self.dialect), self.dialect
            )
        )
        valid_records = records.where("problem IS NULL").withColumn(
            "n_records", F.lit(1)
        )
        invalid_records = records.where("problem IS NOT NULL").hint("rebalance")
        run_concurrently(
            update.spark,
            lambda: self.table.add(update, _keep_first_records(valid_records)),
            lambda: QUARANTINE_TABLE.add(update, invalid_records),
        )

    def result(self) -> DataFrame:
        return self.table.read(self.store.snapshot()).drop("file", "record_no")


def _keep_latest_changes(rows: DataFrame) -> DataFrame:
    """Keep the latest change for each identifier.

    Initial rows have no change time, so any change supersedes them; only `sanitized` is preserved.
    """
    value_cols = (*CHANGE_ORDER, "name", FLAG, "removed")
    latest_values = (
        F.max_by(name, F.struct(*CHANGE_ORDER)).alias(name) for name in value_cols
    )
    return rows.groupBy("identifier").agg(
        *latest_values, F.max("sanitized").alias("sanitized")
    )


class ParticipantChanges(StreamPipeline):
    """Applies registration, update and removal notices to the `initial` participant table.

    The latest notice by effective time wins. Removals are kept as tombstones, so a late-arriving
    older notice cannot restore a participant. Notices without an identifier are quarantined.
    """

    table = StreamTable("participants", _keep_latest_changes)

    def __init__(self, store: Store, initial: DataFrame):
        super().__init__(store)
        self.initial = initial

    def apply(self, batch: DataFrame, update: Update) -> None:
        changes = drop_null_identifiers(batch).select(
            "identifier", *CHANGE_ORDER, "name", FLAG, is_removal().alias("removed")
        )
        rows = last_per_key(changes, ["identifier"], CHANGE_ORDER)
        if self.table.name not in update:
            rows = union_by_name(rows, drop_null_identifiers(self.initial))
        run_concurrently(
            update.spark,
            lambda: self.table.add(update, rows),
            lambda: QUARANTINE_TABLE.add(update, batch.where("identifier IS NULL")),
        )

    def result(self) -> DataFrame:
        return (
            self.table.read(self.store.snapshot())
            .where("removed IS NOT TRUE")
            .select("identifier", "name", FLAG, "sanitized", "change_id")
            .fillna({"sanitized": UNMARKED})
        )
