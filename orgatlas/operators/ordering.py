"""Row numbers, running totals and lag/lead values over windows too large for one task.

Spark evaluates each window partition in a single task. Here rows are range-partitioned into slices
of roughly equal size, regardless of group boundaries. Windows run within each slice, and a summary
of at most two rows per slice carries their results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orgatlas.scratch import checkpoint

_SLICE = "_slice"
_PLACE = "_place"
_GROUP = "_group"
_TIE = "_tie"
# Number of low bits that `monotonically_increasing_id` uses for the offset within a partition.
_ROW_OFFSET_BITS = 33


def with_row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique id to each row. The result is checkpointed to keep ids stable across retries."""
    return checkpoint(rows.withColumn(name, F.monotonically_increasing_id()))


def sort_balanced(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort into partitions of roughly equal size, even if the sort key is skewed."""
    return with_row_ids(rows, _TIE).orderBy(*order_by, _TIE).drop(_TIE)


def _pin_partitions(sorted_df: DataFrame) -> DataFrame:
    """Checkpoint partition ids and row positions, since sampled range bounds vary between runs."""
    position_cols = {
        _SLICE: F.spark_partition_id(),
        _PLACE: F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def with_row_number(sorted_df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers to a sorted DataFrame, preserving order and partitioning."""
    rows = _pin_partitions(sorted_df)
    slice_stats = sorted(
        rows.groupBy(_SLICE).agg(F.min(_PLACE), F.count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][0] + 1 if slice_stats else 1)
    first_numbers = accumulate((size for _, _, size in slice_stats), initial=start)
    for (slice_id, first_position, _), first_number in zip(slice_stats, first_numbers):
        offsets[slice_id] = first_number - first_position
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col(_SLICE))
    return rows.withColumn(name, F.col(_PLACE) + offset).drop(_SLICE, _PLACE)


@dataclass(frozen=True)
class WindowMeasure:
    """A sum or nearest non-null value over the preceding or following rows of a group."""

    value: Column
    is_sum: bool
    looks_ahead: bool

    def over(self, value: Column, window: WindowSpec, order_col: str) -> Column:
        """Evaluate the measure within one window partition."""
        ordered_window = window.orderBy(
            F.desc(order_col) if self.looks_ahead else F.asc(order_col)
        )
        agg_expr = F.sum(value) if self.is_sum else F.last(value, ignorenulls=True)
        return agg_expr.over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))

    def summary(self) -> Column:
        """Return the partial aggregate of a group's rows in one slice, for use by other slices."""
        if self.is_sum:
            return F.sum(self.value)
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.col(_PLACE)))

    def combine(self, partials: Sequence[Column]) -> Column:
        """Merge partial results, which must be ordered nearest first."""
        if self.is_sum:
            return sum(F.coalesce(partial, F.lit(0)) for partial in partials)
        return F.coalesce(*partials)


def sum_before(value: Column | int) -> WindowMeasure:
    """Sum the group's preceding rows; 0 for the first row. `sum_before(1)` counts them."""
    return WindowMeasure(F.lit(value), is_sum=True, looks_ahead=False)


def sum_after(value: Column | int) -> WindowMeasure:
    """Sum the group's following rows; 0 for the last row."""
    return WindowMeasure(F.lit(value), is_sum=True, looks_ahead=True)


def previous_non_null(value: Column) -> WindowMeasure:
    """Get the nearest non-null value among the group's preceding rows."""
    return WindowMeasure(value, is_sum=False, looks_ahead=False)


def next_non_null(value: Column) -> WindowMeasure:
    """Get the nearest non-null value among the group's following rows."""
    return WindowMeasure(value, is_sum=False, looks_ahead=True)


@dataclass(frozen=True)
class DistributedWindow:
    """A replacement for `Window.partitionBy(keys).orderBy(order_by)` for groups of any size."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _n_slices: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> DistributedWindow:
        """Sort and range-partition the rows. With no keys, all rows form one group.

        Tied rows stay in one slice, so end `order_by` with a unique id (see `with_row_ids`).
        """
        if not keys:
            rows = rows.withColumn(_GROUP, F.lit(True))
            keys = [_GROUP]
        partitioned_df = _pin_partitions(rows.orderBy(*keys, *order_by))
        return cls(partitioned_df, tuple(keys), partitioned_df.rdd.getNumPartitions())

    @property
    def rows(self) -> DataFrame:
        """The rows, globally sorted by the keys and ordering columns."""
        return self._rows.drop(_SLICE, _PLACE, _GROUP)

    def where(self, condition: Column) -> DistributedWindow:
        """Filter the rows. Further measures can be added without sorting again."""
        return replace(self, _rows=self._rows.where(condition))

    def checkpoint(self) -> DistributedWindow:
        """Materialize the current measures so that later ones do not recompute them."""
        return replace(self, _rows=checkpoint(self._rows))

    def measure(self, **measures: WindowMeasure) -> DistributedWindow:
        """Add a column for each measure."""
        # Spark plans no further shuffles after a single partition, so use at least two.
        rows = self._rows.repartitionById(max(self._n_slices, 2), _SLICE)
        partials = {name: [F.col(name)] for name in measures}
        if self._n_slices > 1:
            carry_df = self._carried(measures)
            rows = rows.join(
                F.broadcast(carry_df), self._piece() == carry_df["_piece"], "left"
            )
            partials = {
                name: [F.col(name), F.col("_carried")[name]] for name in measures
            }
        slice_window = Window.partitionBy(*self._keys, _SLICE)
        # Look-ahead measures sort descending. Evaluate them first so the rows end up ascending.
        for looks_ahead in (True, False):
            rows = rows.withColumns(
                {
                    name: measure.over(measure.value, slice_window, _PLACE)
                    for name, measure in measures.items()
                    if measure.looks_ahead == looks_ahead
                }
            )
        rows = rows.withColumns(
            {name: measures[name].combine(partials[name]) for name in measures}
        )
        sorted_df = rows.sortWithinPartitions(*self._keys, _SLICE, _PLACE)
        return replace(self, _rows=sorted_df.drop("_piece", "_carried"))

    def _piece(self) -> Column:
        """Return the composite (group, slice) key. Struct comparison treats null keys as equal."""
        return F.struct(F.struct(*self._keys).alias("group"), _SLICE)

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute the carry-over from other slices for each group that may span slice boundaries.

        Such a group holds the first row of some slice, so this returns at most two rows per slice.
        """
        rows = self._rows.withColumn("_piece", self._piece())
        is_slice_start = F.col(_PLACE) == F.shiftleft(
            F.col(_SLICE).cast("bigint"), _ROW_OFFSET_BITS
        )
        boundary_groups = rows.where(is_slice_start).selectExpr(
            "_piece.group AS opener"
        )
        summaries = (
            rows.join(
                F.broadcast(boundary_groups),
                F.expr("_piece.group = opener"),
                "left_semi",
            )
            .groupBy("_piece")
            .agg(*(measure.summary().alias(name) for name, measure in measures.items()))
        )
        group_window = Window.partitionBy("_piece.group")
        carry_cols = [
            measure.over(F.col(name), group_window, f"_piece.{_SLICE}").alias(name)
            for name, measure in measures.items()
        ]
        return summaries.select("_piece", F.struct(*carry_cols).alias("_carried"))
