"""Deduplicate by key, keeping one whole row per key.

These operators use aggregations rather than windows: with partial aggregation a hot key shuffles
only one row per task, and unused columns are pruned from the scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.operators.columns import select_columns, quoted


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, ordered by the `order_by` columns, which must be non-null.

    Null keys are grouped like any other value. Without `order_by`, rows are ordered by the non-key
    columns, nulls last, so the result is still deterministic.
    """
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by the `order_by` columns, which must be non-null."""
    return _one_per_key(df, keys, order_by, F.max_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    sort_exprs = [quoted(name) for name in order_by] or [
        expr for name in value_cols for expr in (F.isnull(quoted(name)), quoted(name))
    ]
    sort_key = F.col(sort_exprs[0]) if len(sort_exprs) == 1 else F.struct(*sort_exprs)
    agg_exprs = [agg_func(quoted(name), sort_key).alias(name) for name in value_cols]
    return select_columns(df.groupBy(*map(quoted, keys)).agg(*agg_exprs), df.columns)
