"""The static side of a stream-static join, bucketed so that each batch can prune its reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.sources.store import Update

ROWS_PER_SHELF = 200_000
_MAX_BUCKETS = 16_384


class StaticTable:
    """A table written by the first batch, hash-bucketed by identifier, one folder per bucket."""

    def __init__(self, name: str, df: DataFrame):
        self._name = name
        self._rows = df

    def shelves_for(self, update: Update, keys: DataFrame) -> DataFrame:
        """Read the buckets that the `identifier` values in `keys` hash to."""
        bucket_count_key = f"shelves_of_{self._name}"
        is_stored = self._name in update
        if not is_stored:
            update.properties[bucket_count_key] = min(
                self._rows.count() // ROWS_PER_SHELF + 1, _MAX_BUCKETS
            )
        bucket = F.pmod(
            F.xxhash64(F.col("identifier").cast("bigint")),
            update.properties[bucket_count_key],
        )
        if not is_stored:
            update.replace_parts(self._name, self._rows, bucket)
        return update.read(
            self._name, [row[0] for row in keys.select(bucket).distinct().collect()]
        )
