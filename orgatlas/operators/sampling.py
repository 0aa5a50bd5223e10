"""Deterministic sampling without replacement.

Rows are selected in order of a hash of their key, so the same seed gives the same sample regardless
of partitioning or task retries. `rand()` and `sample()` do not guarantee this.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.numbers import ceil_div
from orgatlas.operators.ordering import (
    DistributedWindow,
    with_row_number,
    sum_after,
    sum_before,
)

DEFAULT_SEED = 42
MAX_GATHERED_DRAW = 10_000


def sampling_key(key: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a seeded hash of `key`. Rows with the lowest hashes are sampled first."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def draw(df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly `size` rows, or all rows if there are fewer.

    For a small sample, each task emits only its top `size` rows. Samples too large for one task
    use a distributed sort and row numbering instead, which selects the same rows.
    """
    sorted_df = df.orderBy(sampling_key(key, seed).asc_nulls_last(), key)
    if size <= MAX_GATHERED_DRAW:
        return sorted_df.limit(size)
    return (
        with_row_number(sorted_df, "_draw_no")
        .where(F.col("_draw_no") <= size)
        .drop("_draw_no")
    )


def sample_stratified(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    sampling_interval: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one in every `sampling_interval` rows per stratum, rounding the sample size up.

    Keys must be unique within each stratum. Returns the strata, the key, `draw_no`, the stratum
    size `n_members`, and a sampling `weight` that sums to the stratum size over its sampled rows.
    """
    members = df.select(*strata, key).withColumn("_ticket", sampling_key(key, seed))
    ranked = DistributedWindow.of(members, strata, ["_ticket", key]).measure(
        _before=sum_before(1), _after=sum_after(1)
    )
    rank = F.col("_before") + 1
    stratum_size = rank + F.col("_after")
    sample_size = ceil_div(stratum_size, sampling_interval)
    return ranked.rows.where(rank <= sample_size).select(
        *strata,
        key,
        rank.alias("draw_no"),
        stratum_size.alias("n_members"),
        (stratum_size / sample_size).alias("weight"),
    )
