"""Replay archived tables through a streaming pipeline, to backfill its output or to test it.

Rows are delivered to a landing zone in a few batches, in arrival order. The pipeline starts for
each batch and stops once it has caught up, as it would under a scheduler, so every batch after
the first is a restart from the checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.parallel import run_concurrently
from orgatlas.scratch import create_temp_folder
from orgatlas.sources.feed import land_files, stream_lines
from orgatlas.sources.files import FileSystem
from orgatlas.streaming.base import StreamPipeline

NUM_DELIVERIES = 3


class LandingZone:
    """A folder to which an archived table is delivered as Parquet files."""

    def __init__(self, table: DataFrame, arrival_col: str):
        """`arrival_col` is a non-null numeric or timestamp column that increases with arrival."""
        self.table = table
        self.arrival = F.col(arrival_col).cast("bigint")
        self.folder = create_temp_folder(table.sparkSession, "inbox")

    def parts(self, count: int) -> list[DataFrame]:
        """Split the table into `count` batches of roughly equal size, in arrival order."""
        quantiles = [i / count for i in range(count)]
        boundaries = self.table.agg(
            F.percentile_approx(self.arrival, quantiles, 100)
        ).first()[0]
        batches, remaining = [], self.table
        for boundary in (boundaries or [0] * count)[1:]:
            batches.append(remaining.where(self.arrival < boundary))
            remaining = remaining.where(self.arrival >= boundary)
        return [*batches, remaining]

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Stage a batch in an underscore-prefixed folder, which the stream ignores."""
        self._write(df, f"{self.folder}/_{batch_no}")

    def release(self, batch_no: int) -> None:
        """Rename a staged batch's folder to make it visible to the stream."""
        fs = FileSystem(self.table.sparkSession, self.folder)
        fs.rename(f"{self.folder}/_{batch_no}", f"{self.folder}/{batch_no}")

    def stream(self) -> DataFrame:
        """Read the folder as a streaming DataFrame."""
        reader = self.table.sparkSession.readStream.schema(self.table.schema)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)


class FeedLandingZone(LandingZone):
    """A landing zone that writes a table of feed files back out as the original CSV files."""

    def stream(self) -> DataFrame:
        return stream_lines(self.table.sparkSession, self.folder)

    def _write(self, df: DataFrame, folder: str) -> None:
        land_files(df, folder)


def replay(
    pipeline: StreamPipeline,
    *landing_zones: LandingZone,
    combine: Callable[..., DataFrame] = lambda stream: stream,
    n_batches: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay all rows and return the pipeline's result. `combine` merges the input streams."""
    writes = [
        partial(zone.write, batch, batch_no)
        for zone in landing_zones
        for batch_no, batch in enumerate(zone.parts(n_batches))
    ]
    run_concurrently(pipeline.store.spark, *writes)
    for batch_no in range(n_batches):
        for zone in landing_zones:
            zone.release(batch_no)
        pipeline.catch_up(combine(*(zone.stream() for zone in landing_zones)))
    return pipeline.result()
