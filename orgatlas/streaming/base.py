"""Base class for streaming pipelines: one commit per micro-batch and no data loss on restart."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orgatlas.session import listing_defaults
from orgatlas.sources.store import Store, Update

_LAST_BATCH = "last_batch"


class StreamPipeline(ABC):
    """Applies the micro-batches of a stream to the tables of a store.

    Spark may replay a batch after a restart. The batch ID is committed atomically with its rows,
    so replayed batches are skipped. The streaming checkpoint is also kept in the store.
    """

    def __init__(self, store: Store):
        self.store = store

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, update: Update) -> None:
        """Apply one micro-batch of the prepared stream to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query with an optional trigger, e.g. `processingTime="1 minute"`."""
        writer = (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.store.root}/_stream")
            .foreachBatch(self.commit_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        with listing_defaults(stream.sparkSession):
            self.start(stream, availableNow=True).awaitTermination()
        if self.store.snapshot().version == 0:
            # No data has arrived yet. Apply an empty batch so the tables exist and can be read.
            with self.store.update() as update:
                self.apply(
                    update.spark.createDataFrame([], self.prepare(stream).schema),
                    update,
                )

    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch in a single commit, skipping it if it is already committed."""
        if batch_id <= self.store.snapshot().properties.get(_LAST_BATCH, -1):
            return
        with self.store.update() as update:
            self.apply(batch, update)
            update.properties[_LAST_BATCH] = batch_id
