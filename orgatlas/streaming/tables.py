"""Append-only streaming tables, so a micro-batch never rewrites data it did not change."""

import json
import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.times import MICROS_PER_DAY, period_number
from orgatlas.operators.columns import union_by_name
from orgatlas.operators.dedup import last_per_key
from orgatlas.scratch import checkpoint_iteration
from orgatlas.sources.store import Snapshot, Update

COMPACT_EVERY = 8


class StreamTable:
    """A merge-on-read table that stores one segment of partial results per batch.

    Compaction is tiered: every eight segments are compacted into one, every eight of those into
    one, and so on. Both the directory count and write amplification grow only logarithmically.
    `merge` must return the same result whether or not some of its input was already merged.
    """

    def __init__(
        self, name: str, merge: Callable[[DataFrame], DataFrame] = lambda df: df
    ):
        self.name = name
        self.merge = merge

    def add(self, update: Update, df: DataFrame) -> DataFrame:
        """Append one batch, compact if due, and return the appended rows as read back."""
        appended_df = update.append(self.name, df)
        counter_key = f"lots_of_{self.name}"
        n_segments = update.properties[counter_key] = (
            update.properties.get(counter_key, 0) + 1
        )
        while n_segments % COMPACT_EVERY == 0:
            update.compact(self.name, COMPACT_EVERY, self.merge)
            n_segments //= COMPACT_EVERY
        return appended_df

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read all segments and return the merged rows."""
        return self.merge(snapshot.read(self.name))


class KeyedTable:
    """A table that supports upserts and deletes by `keys`."""

    def __init__(self, name: str, keys: Sequence[str]):
        self.name = name
        self._keys = keys
        self._versions = StreamTable(
            name, lambda df: last_per_key(df, keys, ["_at", "_live"])
        )

    def upsert(
        self, update: Update, df: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Delete the keys in `withdrawn`, then upsert the rows in `df`."""
        changes_df = df.withColumn("_live", F.lit(True))
        if withdrawn is not None:
            tombstones_df = withdrawn.select(*self._keys, F.lit(False).alias("_live"))
            changes_df = union_by_name(changes_df, tombstones_df)
        self._versions.add(update, changes_df.withColumn("_at", F.lit(update.version)))

    def read(self, snapshot: Snapshot, key_filter: Column | str = "true") -> DataFrame:
        """Return the current rows, applying `key_filter` to the keys before merging versions."""
        latest_df = self._versions.merge(snapshot.read(self.name).where(key_filter))
        return latest_df.where("_live").drop("_live", "_at")


@dataclass(frozen=True)
class NewEvents:
    """A batch's new events, an upper bound on their count (`at_most`), and the days it covers."""

    rows: DataFrame
    at_most: int
    days: list[int]


class EventLog:
    """A deduplicated event log, sorted by UTC day so that a batch reads only the days it covers.

    Events with equal `keys` are duplicates, so they must also have the same `time_col` value.
    Days are counted from the epoch.
    """

    def __init__(self, name: str, keys: Sequence[str], time_col: str):
        self._keys = list(keys)
        self._time = time_col
        self._table = StreamTable(name)

    def record(self, update: Update, events_df: DataFrame) -> NewEvents:
        """Append and return the events that are not already in the log."""
        new_df, metrics = checkpoint_iteration(
            events_df.distinct().withColumn(
                "_day", period_number(self._time, MICROS_PER_DAY)
            ),
            days=F.to_json(F.collect_set("_day")),
            n_rows=F.count("*"),
        )
        days = json.loads(metrics["days"])
        if self._table.name in update:
            new_df = self._without(new_df, self.on_days(update, days))
        appended_df = self._table.add(update, new_df.sortWithinPartitions("_day"))
        return NewEvents(appended_df.drop("_day"), metrics["n_rows"], days)

    def on_days(self, snapshot: Snapshot, days: Collection[int]) -> DataFrame:
        """Return the events on the given days."""
        day_filter = (
            f"_day IN ({', '.join(map(str, sorted(days)))})" if days else "false"
        )
        return self._table.read(snapshot).where(day_filter).drop("_day")

    def since(self, snapshot: Snapshot, start_day: int) -> DataFrame:
        """Return the events on or after `start_day`."""
        return self._table.read(snapshot).where(F.col("_day") >= start_day).drop("_day")

    def _without(self, events_df: DataFrame, seen_df: DataFrame) -> DataFrame:
        """Anti-join the events with `seen_df`. Keys above the maximum seen key skip the join."""
        max_keys = seen_df.agg(*map(F.max, self._keys)).first()
        bounds = (
            F.col(key) <= F.lit(value) for key, value in zip(self._keys, max_keys)
        )
        in_range = reduce(operator.and_, bounds).eqNullSafe(True)
        unmatched_df = events_df.where(in_range).join(seen_df, self._keys, "left_anti")
        return union_by_name(events_df.where(~in_range), unmatched_df)
