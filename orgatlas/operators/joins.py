"""Join helpers for skewed keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. It
cannot when one side is aggregated by the join key, which is the case these helpers cover.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgatlas.parallel import get_shuffle_partitions

# Row limit for broadcasting a table with a few numeric columns (tens of megabytes).
BROADCAST_ROWS = 500_000

SALT = "_salt"


def add_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    """Add a salt column that distributes each key's rows across all shuffle partitions.

    The salt is a hash of `salt_cols`, so it is deterministic across task retries.
    """
    n_salts = 4 * get_shuffle_partitions(df.sparkSession)
    return df.withColumn(SALT, F.pmod(F.xxhash64(*salt_cols), n_salts))


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner or left equi-join that spreads the hot keys of `skewed_df` across all tasks.

    `salt_cols` are columns of `skewed_df` that vary within a key. Rows of `other_df` are replicated
    only to the salts that occur for their key, so rare keys cost nothing extra. `skewed_df` is
    read twice; checkpoint it first if it is expensive to compute.
    """
    skewed_df = add_salt(skewed_df, salt_cols)
    join_keys = [*on, SALT]
    replicated_df = skewed_df.select(*join_keys).distinct().join(other_df, list(on))
    if condition is None:
        return skewed_df.join(replicated_df, join_keys, how).drop(SALT)
    aliases = {key: f"_other_{key}" for key in join_keys}
    key_conditions = (F.col(key) == F.col(alias) for key, alias in aliases.items())
    joined_df = skewed_df.join(
        replicated_df.withColumnsRenamed(aliases),
        reduce(operator.and_, key_conditions, condition),
        how,
    )
    return joined_df.drop(SALT, *aliases.values())


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    n_lookup_rows: int,
    on: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left-join a narrow lookup table: broadcast it if small enough, else use a salted join."""
    if n_lookup_rows <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), on, "left")
    return salted_join(df, lookup_df, [on], salt_cols, "left")


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    The Bloom filter sets two bits in one word per key. It is capped at `BROADCAST_ROWS` words
    regardless of key count; beyond tens of millions of keys, the false positive rate rises.
    """
    return split_by_keys(df, keys_df, on)[0]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that pass `bloom_filter_by_keys` and the rest. Null is a valid key."""
    key_hash = F.xxhash64(on)
    word_index = F.pmod(key_hash, BROADCAST_ROWS)
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(bits, 64).cast("int")
        )
        for bits in (F.shiftright(key_hash, 52), F.shiftright(key_hash, 58))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    bloom_df = F.broadcast(bloom_df)
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    size: str | None = None,
    least: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add each group's row count as `size` and its minimums per `least` (output name to column).

    Acts as a window over the whole group, but aggregates per salt first so no task holds an entire
    group. Rows with a null key get null aggregates. `df` is read twice.
    """
    df = add_salt(df, salt_cols)
    window = Window.partitionBy(*keys)
    partial_aggs = [F.min(column).alias(name) for name, column in (least or {}).items()]
    final_aggs = {name: F.min(name).over(window) for name in least or {}}
    if size:
        partial_aggs.append(F.count("*").alias(size))
        final_aggs[size] = F.sum(size).over(window)
    totals = df.groupBy(*keys, SALT).agg(*partial_aggs).withColumns(final_aggs)
    return df.join(totals, [*keys, SALT], "left").drop(SALT)


def with_exists_flag(
    df: DataFrame, other_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column for whether the row's key is in `other_df`. Never duplicates rows."""
    existing_keys = other_df.select(key).distinct().withColumn(name, F.lit(True))
    return df.join(existing_keys, key, "left").withColumn(name, F.isnotnull(name))
