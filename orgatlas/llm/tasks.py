"""Helpers for running the operators' NumPy computations on Spark."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orgatlas.llm.arrays import slices_by_size
from orgatlas.operators.columns import quoted
from orgatlas.operators.joins import BROADCAST_ROWS
from orgatlas.scratch import stage
from orgatlas.session import default_settings

Batches = Iterator[pa.RecordBatch]

MAX_ID = 2**63 - 1

# Process text in slices small enough for NumPy's temporary arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 19

# Maximum number of partial sums collected to the driver; above this, executors pre-aggregate them.
_MOST_PARTIAL_SUMS = 256


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return F.col(quoted(name))


def to_utf8_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def id_sort_key(identifier: Column) -> Column:
    """Cast an id to a non-null long sort key, with null ids sorting last."""
    return F.coalesce(identifier.cast("long"), F.lit(MAX_ID))


def iter_text_slices(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about `limit` bytes without splitting individual texts."""
    return (
        texts[part]
        for part in slices_by_size(pc.binary_length(texts).to_numpy(), limit)
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `func`, which maps an array of UTF-8 texts to one value per text."""

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_slices(texts, slice_bytes)]
        )

    udf = F.arrow_udf(apply_to_texts, return_type)
    return lambda text: udf(to_utf8_bytes(text))


def sum_over_partitions(
    df: DataFrame,
    shape: int | tuple[int, ...],
    partition_func: Callable[[Batches], Iterable],
) -> np.ndarray:
    """Sum the fixed-shape arrays that `partition_func` yields for each partition's batches."""

    def sum_arrays(arrays: Iterable[np.ndarray]) -> Batches:
        partial_sum = sum(arrays, np.zeros(shape))
        yield pa.record_batch({"total": [partial_sum.tobytes()]})

    def decode_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from (
                np.frombuffer(raw).reshape(shape) for raw in batch["total"].to_pylist()
            )

    sums = df.mapInArrow(
        lambda batches: sum_arrays(partition_func(batches)), "total binary"
    )
    if df.rdd.getNumPartitions() > _MOST_PARTIAL_SUMS:
        sums = sums.repartition(_MOST_PARTIAL_SUMS)
        sums = sums.mapInArrow(
            lambda batches: sum_arrays(decode_sums(batches)), "total binary"
        )
    arrays = (np.frombuffer(row.total).reshape(shape) for row in sums.collect())
    return sum(arrays, np.zeros(shape))


def store(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize `df` in the shared scratch directory and clean up its shuffle files.

    Returns the staged DataFrame and the aggregate `metrics` observed in the same job, which always
    include `n_rows`.
    """
    metrics = {"n_rows": F.count("*"), **metrics}
    observation = Observation()
    observed = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with default_settings(df.sparkSession, cleanup_conf):
        return stage(observed), observation.get


def adaptive_left_join(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Left-join a narrow lookup table: broadcast it if its row count allows, otherwise shuffle.

    The lookup table is materialized first so that both sides of a shuffle join read directly from
    an exchange, which adaptive query execution (AQE) requires to split a skewed key.
    """
    lookup_df, metrics = store(lookup_df)
    can_broadcast = metrics["n_rows"] <= BROADCAST_ROWS
    return df.join(F.broadcast(lookup_df) if can_broadcast else lookup_df, on, "left")
