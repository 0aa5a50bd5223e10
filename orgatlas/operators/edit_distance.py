"""Find all pairs of strings within Levenshtein distance 2 without a cross join.

Each target is split into equal segments. Two edits affect at most two segments, so a matching
string contains the rest unchanged, shifted by at most two characters. Each choice of two omitted
segments yields one join key. A key covers most of the string, so sharing a common word does not
make strings candidates, and the number of keys is independent of length. No pair is missed.
"""

import json
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.parallel import repartition_for_fan_out

MAX_EDITS = 2
_NUM_SEGMENTS = 7


class _SegmentLayout(NamedTuple):
    """The indices of the two omitted segments and the change in length of each after edits."""

    i: int
    j: int
    grew_i: int = 0
    grew_j: int = 0


def edit_distance_join(
    probe_df: DataFrame, probe_col: str, target_df: DataFrame, target_col: str
) -> DataFrame:
    """Join rows whose strings are at most two edits apart and add a `distance` column.

    `probe_col` and `target_col` name the string columns. Each distinct probe generates 165 keys and
    each distinct target 21, so pass the smaller side as `probe_df`. Both sides are read twice.
    """
    target_layouts, probe_layouts = _build_segment_layouts()
    candidates = (
        _keys(probe_df, probe_col, probe_layouts)
        .toDF("_probe", "_key")
        # Force a sort-merge join: the optimizer ignores the layout fan-out and might broadcast.
        .join(
            _keys(target_df, target_col, target_layouts)
            .toDF("_target", "_key")
            .hint("merge"),
            "_key",
        )
        .select("_probe", "_target")
        .distinct()
    )
    return (
        candidates.join(probe_df.withColumn("_probe", F.xxhash64(probe_col)), "_probe")
        .join(target_df.withColumn("_target", F.xxhash64(target_col)), "_target")
        .withColumn("distance", F.levenshtein(probe_col, target_col, MAX_EDITS))
        .where(F.col("distance") >= 0)
        .drop("_probe", "_target")
    )


def _build_segment_layouts() -> tuple[list[_SegmentLayout], list[_SegmentLayout]]:
    """Build target and probe layouts. Adjacent segments form one gap with one length delta."""
    target_layouts, probe_layouts = [], []
    for first, second in combinations(range(_NUM_SEGMENTS), 2):
        target_layouts.append(_SegmentLayout(first, second))
        if second == first + 1:
            length_deltas = [(0, total) for total in range(-MAX_EDITS, MAX_EDITS + 1)]
        else:
            length_deltas = product((-1, 0, 1), repeat=2)
        probe_layouts.extend(
            _SegmentLayout(first, second, *deltas) for deltas in length_deltas
        )
    return target_layouts, probe_layouts


def _keys(df: DataFrame, column: str, layouts: list[_SegmentLayout]) -> DataFrame:
    """Return a string hash and a join key (hash of retained segments) per string and layout."""

    def segment_offset(segment: str) -> str:
        return f"int(({segment}) * size DIV {_NUM_SEGMENTS})"

    prefix = f"substring(text, 1, {segment_offset('i')})"
    middle = f"substring(text, {segment_offset('i + 1')} + grew_i + 1, {segment_offset('j')} - {segment_offset('i + 1')})"
    suffix = f"substring(text, {segment_offset('j + 1')} + grew_i + grew_j + 1)"
    layout_array = F.from_json(
        F.lit(json.dumps([layout._asdict() for layout in layouts])),
        "array<struct<i: int, j: int, grew_i: int, grew_j: int>>",
    )
    return (
        repartition_for_fan_out(
            df.select(F.col(column).alias("text")).distinct(), "text"
        )
        .selectExpr("text", "bigint(length(text)) AS length")
        .select("*", F.inline(layout_array))
        .selectExpr("*", "length - grew_i - grew_j AS size")
        .selectExpr(
            "xxhash64(text)", f"xxhash64(size, i, j, {prefix}, {middle}, {suffix})"
        )
    )
